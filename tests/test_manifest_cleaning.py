"""Manifest cleaners on hand-built rows, including deliberately messy cells."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlake.operators import manifest as M
from cohortlake.schemas import MANIFEST_FIELDS


def raw(spark, rows):
    """Rows of (field -> text) dicts, numbered in order within one landing_dir."""
    data = [("batch_x", i + 1, *[r.get(c, "") for c in MANIFEST_FIELDS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ["landing_dir", "row_no", *MANIFEST_FIELDS])


def column(df, name):
    return [r[name] for r in df.orderBy("row_no").collect()]


DATES = [
    ("2026-01-07", date(2026, 1, 7)), ("2026/01/09", date(2026, 1, 9)),
    ("17/01/2026", date(2026, 1, 17)), ("04/01/2026", date(2026, 1, 4)),
    ("01/17/2026", date(2026, 1, 17)), ("Jan 25 2026", date(2026, 1, 25)),
    ("Jan 5 2026", date(2026, 1, 5)), ("Feb 14 2026", date(2026, 2, 14)),
    ("January 5, 2026", date(2026, 1, 5)), ("05-Jan-2026", date(2026, 1, 5)),
    ("2026/1/9", date(2026, 1, 9)), ("  jan   5  2026 ", date(2026, 1, 5)),
    ("5 March 2026", date(2026, 3, 5)), ("5.3.2026", date(2026, 3, 5)),
    ("31/02/2026", None), ("Jan 2026", None), ("2026-01-07 10:00", None), ("TBC", None),
    ("07/01/26", None), ("", None), ("   ", None), ("20260-1-1", None),
]


def test_dates(spark):
    df = M.normalize_dates(raw(spark, [{"collection_date": t} for t, _ in DATES]))
    assert column(df, "collection_date") == [d for _, d in DATES]
    assert column(df, "raw_date") == [t for t, _ in DATES]


PURITY = [("0.32", 0.32, False), ("0.772", 0.772, False), ("63%", 0.63, True),
          ("56%", 0.56, True), ("63 %", 0.63, True), ("63", 0.63, False),
          ("0.5%", 0.005, True), ("1", 1.0, False), ("150", 1.5, False), ("-0.1", -0.1, False),
          ("n/a", None, False), ("~60%", None, True), ("", None, False), ("1d", None, False),
          ("1_000", None, False)]


def test_purity(spark):
    df = M.normalize_purity(raw(spark, [{"tumor_purity": t} for t, _, _ in PURITY]))
    got = column(df, "tumor_purity")
    for (text, want, _), value in zip(PURITY, got):
        assert (value is None) == (want is None), text
        if want is not None:
            assert value == pytest.approx(want, rel=1e-6), text
    assert column(df, "was_percent") == [p for _, _, p in PURITY]


def test_sex_platform_qc(spark):
    sexes = ["f", "F", "female", "Female", "m", "M", "male", "Male", " F ", "", "  ", "U",
             "unknown", "fe male"]
    want = ["F", "F", "F", "F", "M", "M", "M", "M", "F", None, None, None, None, None]
    plats = ["novaseq 6000", "NovaSeq6000", "novaseq x", "NovaSeq-X", "NovaSeq 6000",
             " NextSeq 2000 ", "", "NovaSeq X", "novaseq\t6000", "NOVASEQ 6000", "x", "y", "z",
             "w"]
    want_p = ["NovaSeq 6000", "NovaSeq 6000", "NovaSeq X", "NovaSeq X", "NovaSeq 6000",
              "NextSeq 2000", "", "NovaSeq X", "novaseq\t6000", "NovaSeq 6000", "x", "y", "z",
              "w"]
    qcs = ["pass", "PASS", "", " PASS", "fail", "PENDING", "Pass ", "", "", "", "", "", "", ""]
    want_q = ["PASS", "PASS", None, "PASS", "FAIL", "PENDING", "PASS", None, None, None, None,
              None, None, None]
    rows = [{"sex_reported": s, "sex_inferred": s, "sequencing_platform": p, "qc_status": q}
            for s, p, q in zip(sexes, plats, qcs)]
    r = raw(spark, rows)
    assert column(M.normalize_sex(r), "sex_reported") == want
    assert column(M.normalize_sex(r), "sex_inferred") == want
    assert column(M.normalize_platform(r), "sequencing_platform") == want_p
    assert column(M.normalize_qc_status(r), "qc_status") == want_q


def test_text_fields(spark):
    r = raw(spark, [{"sample_id": "  S-1\t", "batch_id": " ", "tissue": " LUNG ",
                     "notes": "  a,\n b  ", "patient_id": " "}])
    row = M.clean_text_fields(r).first()
    assert (row.sample_id, row.batch_id, row.tissue, row.notes, row.patient_id) == \
        ("S-1", "", "lung", "a,\n b", None)


def test_dedupe_prefers_decimal_purity_on_a_tie(spark):
    base = {"sample_id": "S-1", "batch_id": "b", "patient_id": "P", "tissue": "lung"}
    r = raw(spark, [{**base, "tumor_purity": "57%"}, {**base, "tumor_purity": "0.64"}])
    out = M.clean_manifest(r).collect()
    assert len(out) == 1 and out[0].tumor_purity == pytest.approx(0.64)
    kept = M.dedupe_best_record(r).first()
    assert (kept.row_no, kept.n_rows) == (2, 2)


def test_dedupe_prefers_complete_then_earliest(spark):
    base = {"sample_id": "S-1", "batch_id": "b"}
    r = raw(spark, [{**base, "tumor_purity": "63%"},
                    {**base, "tumor_purity": "63%", "notes": "fuller"},
                    {**base, "tumor_purity": "0.5"},
                    {"sample_id": " ", "batch_id": "b", "notes": "first blank"},
                    {"sample_id": "", "batch_id": "b", "notes": "second blank"}])
    got = {(x.sample_id, x.row_no) for x in M.dedupe_best_record(r).collect()}
    assert got == {("S-1", 2), ("", 4)}


def test_completeness_counts_zero_and_skips_blank_keys(spark):
    r = raw(spark, [{"sample_id": "", "batch_id": "b", "tumor_purity": "0",
                     "sequencing_platform": ""}])
    assert M.score_completeness(r).first().completeness == 2


def test_unparsed_values_include_losing_rows(spark):
    r = raw(spark, [{"sample_id": "S", "batch_id": "b", "collection_date": "TBC",
                     "tumor_purity": "n/a", "sex_reported": "U", "sex_inferred": " "},
                    {"sample_id": "S", "batch_id": "b", "collection_date": "31/02/2026"}])
    got = {(x.row_no, x.field, x.raw_value) for x in M.unparsed_manifest_values(r).collect()}
    assert got == {(1, "collection_date", "TBC"), (1, "tumor_purity", "n/a"),
                   (1, "sex_reported", "U"), (2, "collection_date", "31/02/2026")}
    dups = M.duplicate_manifest_keys(r).collect()
    assert [(d.sample_id, d.n_rows) for d in dups] == [("S", 2)]
