"""Area names matched to regions, against a comparison of every name with every region."""

from __future__ import annotations

from aeolus.operators.area_names import match_regions, name_pieces

GRID = [("Crete", "Administration of Crete"), ("Epirus and Western Macedonia", "West"),
        ("Macedonia and Thrace", "North"), ("Macedonia and Thrace", "North"), (None, "Nowhere")]
#: Made up for the test: short, misspelt, reordered, ambiguous and empty names.
NAMES = ["Crete", " CRETE ", "the Creete", "Thrace, Macedonia", "Macedonia", "Western Macedonya", "Ｃｒｅｔｅ",
         "Lake District", "", " ", "12", "of the", "Mac", "Œta", "ce"]


def test_pieces_ignore_case_blanks_and_order():
    assert name_pieces("Administration of  CRETE") == name_pieces("crete") == ["cre", "ete", "ret"]
    assert name_pieces("Thrace and Io") == name_pieces("io thrace")
    assert name_pieces(None) == name_pieces("the 12") == []


def test_matches_equal_comparing_all(spark):
    expected = set()
    for name in NAMES:
        own = set(name_pieces(name))
        scores = {(region, sub): len(own & set(name_pieces(region))) / len(own)
                  for region, sub in GRID if region and own}
        best = max(scores.values(), default=0)
        winners = [key for key, score in scores.items() if score == best >= 0.4]
        expected |= {(name, 7, *key, best, best >= 0.8 and len(winners) == 1) for key in winners}
        if not winners:
            expected.add((name, 7, None, None, None, False))
    names = spark.createDataFrame([(name, 7) for name in NAMES], "name string, report_rows long")
    found = [tuple(row) for row in match_regions(names, spark.createDataFrame(GRID, "region string, sub_region string")).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert ("Macedonia", 7, "Macedonia and Thrace", "North", 1.0, False) in expected
    assert ("Thrace, Macedonia", 7, "Macedonia and Thrace", "North", 1.0, True) in expected
