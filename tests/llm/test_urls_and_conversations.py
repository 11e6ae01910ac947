"""URL verdicts, conversation repairs and shared prefixes against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from aeolus.llm import conversation_repair, turn_tries, url_models

VISIBLE = r"[^\x20\x09-\x0D]"
RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    # made up for the test
    cases = {
        "https://A.Shop.COM/en/1?x=/": ("a.shop.com", "/en/1", "shop.com/en/", "block"),
        "http://www.shop.com/en/#top": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://shop.com/EN/": ("shop.com", "/EN/", "com/", "allow"),
        "http://xshop.com/en/": ("xshop.com", "/en/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, None),
        "x://y://shop.com/en/": ("y:", "//shop.com/en/", None, None),
        "shop.com/en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://com?a\n": ("com", "", None, None), "http://long.com/" + "é/" * 20_000: None}
    pages = spark.createDataFrame([(i, url, "unused") for i, url in enumerate([*cases, None])],
                                  "page_id long, url string, host string")
    found = {row.page_id: row for row in url_models.judge_urls(pages, RULES).collect()}
    assert len(found) == len(cases) + 1
    for i, expected in enumerate(cases.values()):
        if expected:
            assert tuple(found[i])[1:4] == expected[:3]
            assert found[i].verdict == expected[3] or expected[3] is None and found[i].verdict in ("allow", "block")
    assert url_models.judge_urls(pages.limit(0), RULES).count() == 0


def test_urls_without_a_rule_are_judged_by_their_letters(spark):
    pick = random.Random(4)
    hosts = {True: ["garden", "museum", "library"], False: ["xxwin", "xxbet", "xxluck"]}

    def url(good: bool, top: str) -> str:
        return f"http://{pick.choice(hosts[good])}{pick.randrange(999)}.{top}/{pick.randrange(9999)}"

    rows = [(i, url(i % 2 == 0, ("com", "net")[i % 2])) for i in range(400)]
    rows += [(1000 + i, url(i % 2 == 0, "org")) for i in range(100)]
    found = url_models.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                  {"com/": "allow", "net/": "block"}).where("rule is null").collect()
    assert sum((row.verdict == "allow") == (row.page_id % 2 == 0) for row in found) >= 95


def plain_repair(shape: str) -> tuple[int, str]:
    """The cheapest edits, by trying all in order of cost and letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(shape):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            letter, extra = shape[at].lower(), 3 * shape[at].isupper()
            if letter in "sua":
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + letter))
            for role in "ua" if letter != "x" else "":
                heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first_by_alphabet():
    pick = random.Random(1)
    for _ in range(500):
        shape = "".join(pick.choices("suaoSUAOx", [1, 6, 6, 1, 1, 1, 1, 1, 2], k=pick.randrange(12)))
        assert conversation_repair.cheapest_edits(shape) == plain_repair(shape)
        assert conversation_repair.cheapest_edits(shape, 2, 3) == plain_repair(shape)
    long = "".join(pick.choices("uaUx", k=900))
    assert conversation_repair.cheapest_edits(long) == plain_repair(long)


def made_turns(seed: int) -> list[tuple]:
    """Made up for the test: short and long conversations with damage, nulls, ties and copies."""
    pick = random.Random(seed)
    texts = ["Yes.", "No?", "Well", " \n", "", None, "Fine! ", "É。", "a b\tc."]
    rows = [(conv, pick.choice([None, *range(9)]), pick.choice(["system", "user", "assistant", "user", "tool", None]),
             pick.choice(texts)) for conv in range(60) for _ in range(pick.randrange(9))]
    rows += [(70, i, ("user", "assistant")[i % 2], f"turn {i // 3}.") for i in range(300)]
    return rows + [(100 + conv, i, "user", f"{i}.") for conv in range(40) for i in range(3)]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns, key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
            for conv, turns in conversations.items()}


SCHEMA = "conv_id long, turn long, role string, text string"


def test_repairs_of_odd_conversations(spark):
    rows = made_turns(5)
    ids = spark.range(200).withColumnRenamed("id", "conv_id")
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns, ids).collect()}
    conversations, empty = in_order(rows), hashlib.sha256().hexdigest()
    for conv in range(200):
        own, shape, faults, seen = conversations.get(conv, []), "", [0, 0, 0], set()
        for _, _, role, text in own:
            visible = re.findall(VISIBLE, text)
            letter = role[:1] if role[:1] in {"s", "u", "a"} else "o"
            fault = 0 if not visible else 1 if (role, text) in seen else 2 if visible[-1] not in ".!?" else None
            if fault is not None:
                faults[fault] += 1
                letter = letter.upper() if fault == 2 else "x"
            seen.add((role, text))
            shape += letter
        numbers = {turn for known, turn, *_ in own if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in {"su", "ua", "au"} for a, b in zip(own, own[1:]))
        cost, audit = plain_repair(shape)
        lines, source = [], 0
        for edit in audit:
            odd = (len(audit) - audit.count("D") - len(lines)) % 2
            role = own[source][2] if edit == "K" else "assistant" if odd else "user"
            if edit != "D":
                lines.append(f"{role}:{'' if edit == 'I' else own[source][3]}")
            source += edit != "I"
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert found[conv] == (gaps, *faults, illegal, cost, audit, digest)
    assert found[199] == (0, 0, 0, 0, 0, 0, "", empty)
    assert conversation_repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0


@pytest.mark.parametrize("trie_turns", [turn_tries.TRIE_TURNS, 7])
def test_shared_prefixes_of_odd_conversations(spark, trie_turns):
    rows = [*made_turns(6), (None, 1, "user", "nobody's")]
    ids = spark.range(150).withColumnRenamed("id", "conv_id")
    found = turn_tries.shared_prefixes(spark.createDataFrame(rows, SCHEMA), ids, trie_turns).collect()
    conversations = in_order(rows[:-1])
    members, ends = defaultdict(list), defaultdict(list)
    for conv in range(150):
        turns = tuple(turn[2:] for turn in conversations.get(conv, []))
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] += not children[prefix]
        if prefix:
            saved[prefix] += (len(members[prefix]) - 1) * len(re.findall(VISIBLE + "+", prefix[-1][1]))
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    expected = [(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), children[p], leaves[p],
                 saved[p], hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_no_conversations_share_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turn_tries.shared_prefixes(nothing, nothing).count() == 0
