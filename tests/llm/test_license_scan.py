"""License places against a plain search of whole texts."""

from __future__ import annotations

import re

import pytest

from bedside.llm import jobs, license_scan
from tests.conftest import data_dir
from tests.llm.rows import ODD, documents, prose

MIT = license_scan.NOTICES[9].words
#: Made-up texts with phrases at their ends, over line breaks, cut off, and disturbed.
TEXTS = [
    *ODD,
    "MIT License",
    "the mit-license, MIT  LICENSE\nand\tCC BY",
    "mité license", "submit license", "K mit license K",
    "GNU General Public Licenses. gnu general x public license",
    "cc by cc by cc-by-nc apache license apache",
    "gnu general public license " * 300,
    f"{prose(3, 50)} {MIT.upper()} {prose(4, 50)} {MIT}",
    MIT.replace("charge", "any charge"),
    MIT.replace("any person", "person"),
    " ".join(reversed(MIT.split())),
    "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA", "of the " * 3000,
    "license", "mit", "license mit",
]


def expected(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places = []
    for label, phrase, _ in license_scan.PHRASES:
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_plain_search(spark, tmp_path):
    documents(spark, TEXTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: expected(t) for i, t in enumerate(TEXTS)}
    for r in got.values():
        labels = r["labels"].split(",")
        assert labels == sorted(set(labels)) and 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
        assert set(r["base_labels"].split(",")) <= {*labels, ""}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_in_a_data_folder(spark, folder):
    got = {r["doc_id"]: tuple(r)[1:6] for r in jobs.document_licenses(spark, data_dir(folder)).collect()}
    assert got == {r["doc_id"]: expected(r["text"]) for r in spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text").collect()}


def test_disturbed_notices(spark):
    found = {r["doc_id"]: [(x["label"], x["first_word"], x["last_word"] - x["first_word"]) for x in r["found"]] for r in license_scan.find_licenses(documents(spark, TEXTS), license_scan.NOTICES).collect()}
    at = {t: i for i, t in enumerate(TEXTS)}
    n = len(MIT.split())
    assert [x[0] for x in found[at[TEXTS[-10]]]] == ["mit", "mit"] and found[at[TEXTS[-10]]][0][1:] == (50, n - 1)
    assert found[at[TEXTS[-9]]] == [("mit", 0, n)] and found[at[TEXTS[-8]]] == [("mit", 0, n - 2)]
    assert found[at[TEXTS[-7]]] == [] and found[at["of the " * 3000]] == []
    assert [x[0] for x in found[at["Licensed under CC BY-NC 4.0"]]] == ["cc-by-nc"]
    assert [x[0] for x in found[at["Licensed under CC BY-SA"]]] == ["cc-by-sa"]


def test_repeated_rows_and_bad_notices(spark):
    docs = documents(spark, ["mit license", "x"])
    assert sorted(r["n_words"] for r in license_scan.find_licenses(docs.union(docs)).collect()) == [1, 2]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_scan.find_licenses(docs, [license_scan.Notice("x", "word")])
