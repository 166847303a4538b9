"""VCF decoders on hand-written lines; the variants described are made up for the tests."""

from itertools import permutations

import pytest

from cohortlake.operators import vcf as V

HEAD = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS"]
INFO1 = "CALLER=mutect2;MAX_POP_AF=0.0;HOTSPOT;CSQ=KRAS|missense_variant|MODERATE|c.35G>T|p.Gly12Val|2/5"
GOOD1 = f"chr12\t1200\t.\tC\tA\t88.5\tPASS\t{INFO1}\tGT:AD:DP:VAF\t0/1:60,40:100:0.4"
INFO2 = "CALLER=strelka2;CCF=0.9;GNOMAD_AF_POPMAX=1e-5;CSQ=TP53|stop_gained|HIGH|c.9G>T|p.Glu3Ter|1/11|ENST0001.1"
GOOD2 = f"chr17\t3400\trs7\tG\tT\t.\tPASS\t{INFO2}\tGT:AD:DP:VAF\t0/1:75,25:100:25.00"


def lines(spark, files):
    rows = [(d, f, i + 1, text) for (d, f), body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, "landing_dir string, file_name string, line_no bigint, line string")


def one(spark, *data, name="S-1.somatic.vcf"):
    return lines(spark, {("b1", name): HEAD + list(data)})


def test_two_layouts_decode(spark):
    rows = {r.line_no: r for r in V.decode_vcf(one(spark, GOOD1, GOOD2)).collect()}
    a, b = rows[3], rows[4]
    assert (a.sample_id, a.batch_id, a.chrom, a.pos, a.vcf_id, a.qual) == \
        ("S-1", "b1", "chr12", 1200, None, pytest.approx(88.5))
    assert (a.caller, a.hotspot, a.gene, a.hgvsp, a.exon, a.mane_select) == \
        ("mutect2", True, "KRAS", "p.Gly12Val", "2/5", None)
    assert (a.ad_ref, a.ad_alt, a.dp, a.gt) == (60, 40, 100, "0/1")
    assert a.vaf == pytest.approx(0.4) and a.max_pop_af == 0.0 and a.ccf is None
    assert (b.vcf_id, b.qual, b.hotspot, b.mane_select) == ("rs7", None, False, "ENST0001.1")
    assert b.vaf == pytest.approx(0.25) and b.ccf == pytest.approx(0.9)
    assert b.gnomad_af_popmax == pytest.approx(1e-5)


def test_malformed_lines_are_reported_and_skipped(spark):
    cut = "\t".join(GOOD1.split("\t")[:8])
    wide = GOOD1 + "\textra"
    short = GOOD1.rsplit(":", 1)[0]
    df = one(spark, GOOD1, cut, wide, short, "   ", "", GOOD2 + "\r")
    rej = {r.line_no: (r.n_columns, r.reason, r.n_format_keys, r.n_sample_values)
           for r in V.reject_malformed_rows(df).collect()}
    assert rej == {4: (8, "columns", None, None), 5: (11, "columns", 4, 4),
                   6: (10, "format", 4, 3), 7: (1, "columns", None, None)}
    decoded = V.decode_vcf(df).collect()
    assert sorted(r.line_no for r in decoded) == [3, 9]
    assert [r.vaf for r in decoded if r.line_no == 9] == [pytest.approx(0.25)]


@pytest.mark.parametrize("info,caller,hotspot", [
    ("HOTSPOT=0;CSQ=A|b|LOW", None, True),
    ("HOTSPOT=1", None, True),
    ("HOTSPOT=", None, False),
    ("CALLER=a;CALLER=b;;", "b", False),
    ("CALLER=", "", False),
    ("CALLER", "true", False),
    (" CALLER =x; HOTSPOT ", "x", True),
])
def test_info_semantics(spark, info, caller, hotspot):
    line = f"1\t5\t.\tA\tG\t1\tPASS\t{info}\tGT\t0/1"
    r = V.extract_info_annotations(one(spark, line)).first()
    assert (r.caller, r.hotspot) == (caller, hotspot)


def test_decode_info_keeps_last_duplicate_and_flags(spark):
    line = "1\t5\t.\tA\tG\t1\tPASS\tA=1;B;A=2;;C=\tGT\t0/1"
    got = {(r.info_key, r.info_value) for r in V.decode_info(one(spark, line)).collect()}
    assert got == {("A", "2"), ("B", None), ("C", "")}


def test_consequence_edge_cases(spark):
    no_csq = "1\t5\t.\tA\tG\t1\tPASS\tCALLER=x\tGT\t0/1"
    two = "1\t6\t.\tA\tG\t1\tPASS\tCSQ=G1|c1|HIGH|x|y|1/2,G2|c2|LOW\tGT\t0/1"
    empty = "1\t7\t.\tA\tG\t1\tPASS\tCSQ=G|c|LOW|||\tGT\t0/1"
    rows = {r.line_no: r for r in V.decode_consequence(one(spark, no_csq, two, empty)).collect()}
    assert all(getattr(rows[3], c) is None for c in V.CSQ_FIELDS)
    assert rows[4].exon == "1/2,G2" and rows[4].mane_select == "c2"
    assert (rows[5].hgvsc, rows[5].hgvsp, rows[5].exon) == (None, None, None)


@pytest.mark.parametrize("fmt,sample,ad,dp,vaf,gt", [
    ("GT:AD:DP:VAF", "0/1:5,.:10:0.5", (None, None), 10, 0.5, "0/1"),
    ("GT:AD:DP:VAF", "0/1:1,2,3:1.5:1d", (None, None), None, None, "0/1"),
    ("VAF:DP:GT:AD", "56.14:20:./.:7,3", (7, 3), 20, 0.5614, "./."),
    ("GT:AD", "0|1:12", (None, None), None, None, "0|1"),
    ("GT:DP:DP", "0/1:5:9", (None, None), 9, None, "0/1"),
    ("GT:VAF", "0/1:1.0", (None, None), None, 1.0, "0/1"),
    ("GT:VAF", "0/1:9.66", (None, None), None, 0.0966, "0/1"),
    ("GT:VAF", "0/1:.", (None, None), None, None, "0/1"),
])
def test_genotype_depth_vaf(spark, fmt, sample, ad, dp, vaf, gt):
    line = f"1\t5\t.\tA\tG\t1\tPASS\tCSQ=X\t{fmt}\t{sample}"
    r = V.decode_vcf(one(spark, line)).first()
    assert ((r.ad_ref, r.ad_alt), r.dp, r.gt) == (ad, dp, gt)
    assert (r.vaf is None) if vaf is None else r.vaf == pytest.approx(vaf, rel=1e-6)


@pytest.mark.parametrize("bad", [
    "1\tx\t.\tA\tG\t1\tPASS\tCSQ=X\tGT\t0/1",
    "1\t1,234\t.\tA\tG\t1\tPASS\tCSQ=X\tGT\t0/1",
    "1\t5\t.\tA\tG\t1\tPASS\tCALLER=a;CSQ\tGT:DP\t0/1",
    "1\t5\t.\tA\tG\t1\tPASS\tCSQ=X\tGT:DP\t0/1:3000000000",
])
def test_fatal_line_fails_whole_file(spark, bad):
    df = lines(spark, {("b1", "S-1.somatic.vcf"): HEAD + [GOOD1, bad, GOOD2],
                       ("b1", "S-2.somatic.vcf"): HEAD + [GOOD1]})
    failed = V.isolate_failed_files(df).collect()
    assert [(f.file_name, f.first_fatal_line, f.n_lines) for f in failed] == \
        [("S-1.somatic.vcf", 4, 3)]
    assert {r.file_name for r in V.decode_vcf(df).collect()} == {"S-2.somatic.vcf"}
    counts = {r.file_name: (r.n_data_lines, r.n_rejected, r.n_decoded, r.failed)
              for r in V.file_decode_counts(df).collect()}
    assert counts["S-1.somatic.vcf"][2:] == (0, True)
    dead = V.dead_letters(df).collect()
    assert {(d.line_no, d.reason) for d in dead} == {(3, "failed_file"), (4, "failed_file"),
                                                     (5, "failed_file")}


def test_other_file_names_are_ignored(spark):
    df = lines(spark, {("b1", "S-1.somatic.vcf.gz"): HEAD + [GOOD1],
                       ("b1", "S-1.lane7.somatic.vcf"): HEAD + [GOOD1]})
    got = V.decode_vcf(df).collect()
    assert [(r.file_name, r.sample_id) for r in got] == [("S-1.lane7.somatic.vcf", "S-1")]


def test_law_data_lines_equal_decoded_plus_dead_letters(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.001" / "vcf_lines.parquet"))
    data = V.vcf_data_lines(df).count()
    assert data == V.decode_vcf(df).count() + V.dead_letters(df).count()


def test_a_load_finds_info_keys_without_taking_every_part_apart(spark):
    lines = spark.createDataFrame([], "landing_dir string, file_name string, line_no bigint, line string")
    plan = V.for_loading(V.parsed_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_info_keys_with_white_space_flags_and_repeats(spark):
    infos = ["CCF=0.1; CCF =0.2", "CCF=0.1;CCF", "CCF;CCF=0.3;", " CCF =0.4;X= a=b ", "XCCF=0.1;=CCF", "CCF=0.5\tx"]
    rows = [("b", "S.somatic.vcf", i, f"1\t5\t.\tA\tC\t.\tPASS\t{info}\tGT\t0/1") for i, info in enumerate(infos)]
    lines = spark.createDataFrame(rows, "landing_dir string, file_name string, line_no bigint, line string")
    found = {r.line_no: r.ccf for r in V.extract_info_annotations(lines).collect()}
    assert {k: v and round(v, 3) for k, v in found.items()} == {0: 0.2, 1: None, 2: 0.3, 3: 0.4, 4: None}


def test_a_load_does_not_split_info(spark):
    lines = spark.createDataFrame([], "landing_dir string, file_name string, line_no bigint, line string")
    plan = V.for_loading(V.parsed_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" in plan and ", ;, -1" not in plan


def test_info_keys_equal_those_of_a_plain_reader(spark):
    """All orders of made-up parts: the last one with a key counts, whatever stands between."""
    parts = ["CALLER=a=b", " CALLER =é ", "CALLER", "HOTSPOT", " HOTSPOT =", "XHOTSPOT=1", "", "NOTE=x y", "CALLER X=1"]
    infos = [";".join(p) for n in (1, 2, 3) for p in permutations(parts, n)]
    rows = [("b", "S.somatic.vcf", i, f"1\t5\t.\tA\tC\t.\tPASS\t{info}\tGT\t0/1") for i, info in enumerate(infos)]
    lines = spark.createDataFrame(rows, "landing_dir string, file_name string, line_no bigint, line string")
    found = {r.line_no: (r.caller, r.hotspot) for r in V.extract_info_annotations(lines).collect()}

    def read(info):
        last = {k.strip(): v if eq else None for k, eq, v in (p.partition("=") for p in info.split(";"))}
        caller = (last["CALLER"] or "true") if "CALLER" in last else None
        return caller, "HOTSPOT" in last and last["HOTSPOT"] != ""

    assert found == {i: read(info) for i, info in enumerate(infos)}
