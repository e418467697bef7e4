"""Documents without contact data: what is found, what stays, and where the key shows. All values are made up."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from slotcast.llm import queries

FOUND = {
    "emails": ["jane.d+x@mail.example.com", "Jane.D+x@MAIL.example.com", "a_b@c.de", "q@x1.org"],
    "phones": ["+1 (212) 555-0100", "+44 (212) 555-0100", "+358 (212) 555-0101"],
    "ips": ["10.0.0.1", "255.255.255.255", "8.8.4.4"],
    "cards": ["4111111111111111", "5500000000000004"],
}
STAYS = ["4111111111111112", "41111111111111111", "x4111111111111111", "1.2.3.4.5", "256.1.1.1", "v10.0.0.1", "4.0",
         "12345678901", "a@b", "a@b.c1", "+1 (212) 555-01001", "9f86d081884c7d659a2feaa0c55ad015", "2024-02-29"]


@pytest.fixture
def run(spark, scratch):
    """Run the query over made-up texts, with a key that is easy to find."""
    def build(texts):
        folder = os.path.join(scratch, uuid.uuid4().hex)
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        with open(f"{folder}/key.txt", "w") as f:
            f.write("sesame-of-the-test\n")
        return queries.document_pseudonyms(spark, folder, f"{folder}/key.txt")
    return build


def test_findings_are_replaced_and_everything_else_stays(run):
    found = [(kind, v) for kind, values in FOUND.items() for v in values]
    long = " ".join(["word 12 34"] * 50_000)
    texts = [f"\u00e9{v}, ({v})\n {STAYS[i % len(STAYS)]}" for i, (_, v) in enumerate(found)]
    rows = {r.doc_id: r for r in run(texts + STAYS + [None, "", long, long + " 10.0.0.1"]).collect()}
    names = {}
    for i, (kind, value) in enumerate(found):
        got = re.fullmatch(r"\u00e9(.*), \((.*)\)\n " + re.escape(STAYS[i % len(STAYS)]), rows[i].text)
        assert got and got[1] == got[2] and value not in rows[i].text
        assert [rows[i][k] for k in FOUND] == [2 * (k == kind) for k in FOUND]
        names.setdefault(got[1], set()).add(value.lower() if "@" in value else value)
    assert all(len(values) == 1 for values in names.values()) and len(names) == len(found) - 1
    for i, text in enumerate(STAYS + [None, "", long], len(found)):
        assert tuple(rows[i]) == (i, text, 0, 0, 0, 0)
    last = rows[len(rows) - 1]
    assert last.ips == 1 and last.text.startswith(long + " ") and last.text.split(" ")[-1] in names


def test_plans_do_not_show_the_key(run):
    result = run(["call +1 (212) 555-0100"])
    assert result.first().phones == 1
    plans = result._jdf.queryExecution()
    assert "sesame" not in plans.toString() and "sesame" not in plans.debug().codegenToSeq().toString()


def test_each_run_draws_a_key_without_a_file(spark, run, scratch, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY_FILE", raising=False)
    folder = os.path.join(scratch, uuid.uuid4().hex)
    spark.createDataFrame([(1, "10.0.0.1"), (2, "10.0.0.1")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    one, two = ({r.text for r in queries.document_pseudonyms(spark, folder).collect()} for _ in range(2))
    assert len(one) == len(two) == 1 and one != two
