"""Reference SQL (DuckDB dialect) stating what each job returns, as a test of the jobs.

Each constant is one SELECT over the input tables registered as views under
their names (manifest_rows, vcf_lines, landing_files, curated_samples,
curated_variants). Shared steps are written once as CTE text and composed.
Jobs whose output carries a load time, a secret-keyed value or an estimate
have no reference SQL.
"""

from __future__ import annotations

# White space as Python's str.isspace sees it (Unicode White_Space and 0x1c-0x1f).
_WS = (r"[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
_NUM = rf"^{_WS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$"
_INT = rf"^{_WS}*([+-]?[0-9]+){_WS}*$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{_NUM}', 1) AS DOUBLE)"


def _is_int(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{_INT}'), false)"


def _int(x: str, t: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_extract({x}, '{_INT}', 1) AS {t})"


def _frac(x: str) -> str:
    return f"(CASE WHEN {x} > 1.0 THEN {x} / 100.0 ELSE {x} END)"


_MONTHS = ("['january','february','march','april','may','june','july','august',"
           "'september','october','november','december']")
_ABBR = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_MON_RE = ("(january|february|march|april|may|june|july|august|september|october|november"
           "|december|jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)")
_MMM_RE = "(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
_Y, _N = "([0-9]{4})", "([0-9]{1,2})"
# Date shapes, each with its (year, month, day) group orders in pattern order.
_SHAPES = [
    (f"{_Y}-{_N}-{_N}", [(1, 2, 3)]),
    (f"{_Y}/{_N}/{_N}", [(1, 2, 3)]),
    (f"{_N}/{_N}/{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (f"{_N}-{_N}-{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (rf"{_N}\.{_N}\.{_Y}", [(3, 2, 1), (3, 1, 2)]),
    (f"{_MON_RE} {_N} {_Y}", [(3, 1, 2)]),
    (f"{_MON_RE} {_N}, {_Y}", [(3, 1, 2)]),
    (f"{_N} {_MON_RE} {_Y}", [(3, 2, 1)]),
    (f"{_N}-{_MMM_RE}-{_Y}", [(3, 2, 1)]),
]


def _date(t: str) -> str:
    parts = []
    for shape, orders in _SHAPES:
        g = {i: f"regexp_extract({t}, '(?i)^{shape}$', {i})" for i in (1, 2, 3)}
        for yi, mi, di in orders:
            month = (f"coalesce(nullif(list_position({_MONTHS}, lower({g[mi]})), 0), "
                     f"nullif(list_position({_ABBR}, lower({g[mi]})), 0), "
                     f"TRY_CAST({g[mi]} AS INTEGER))")
            parts.append(f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({g[yi]} AS INTEGER), "
                         f"{month}, TRY_CAST({g[di]} AS INTEGER)) AS DATE)")
    return "coalesce(" + ", ".join(parts) + ")"


def _sex(x: str) -> str:
    v = f"lower({_strip(x)})"
    return f"(CASE WHEN {v} IN ('f', 'female') THEN 'F' WHEN {v} IN ('m', 'male') THEN 'M' END)"


def _purity(x: str) -> str:
    s = _strip(x)
    body = f"left({s}, length({s}) - 1)"
    return (f"(CASE WHEN {s} = '' THEN NULL WHEN suffix({s}, '%') "
            f"THEN {_num(body)} / 100.0 ELSE {_frac(_num(s))} END)")


def _platform(x: str) -> str:
    s = _strip(x)
    key = f"replace(replace(lower({s}), ' ', ''), '-', '')"
    return (f"(CASE {key} WHEN 'novaseq6000' THEN 'NovaSeq 6000' "
            f"WHEN 'novaseqx' THEN 'NovaSeq X' ELSE {s} END)")


_FIELDS = ["sample_id", "patient_id", "batch_id", "collection_date", "tissue", "diagnosis",
           "disease_group", "tumor_purity", "sex_reported", "sex_inferred",
           "sequencing_platform", "qc_status", "notes", "library_prep"]
SAMPLE_COLS = ["sample_id", "batch_id", "patient_id", "collection_date", "tissue", "diagnosis",
               "disease_group", "tumor_purity", "sex_reported", "sex_inferred",
               "sequencing_platform", "qc_status", "notes", "library_prep"]
_TEXT_COLS = {"sample_id", "batch_id", "patient_id", "tissue", "diagnosis", "disease_group",
              "sex_reported", "sex_inferred", "sequencing_platform", "qc_status", "notes",
              "library_prep"}
_COMPLETENESS = " + ".join(
    (f"(CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN 1 ELSE 0 END)" if c in _TEXT_COLS
     else f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)") for c in SAMPLE_COLS)

# m0: raw rows, NULL read as ''; m1: every cleaned value, with raw cells kept;
# m2: completeness and the rank of each row within its key; clean: kept rows.
MANIFEST_CTE = f"""
m0 AS (
  SELECT landing_dir, row_no, {", ".join(f"coalesce({c}, '') AS {c}" for c in _FIELDS)},
         regexp_replace({_strip("coalesce(collection_date, '')")}, '{_WS}+', ' ', 'g') AS date_text
  FROM manifest_rows),
m1 AS (
  SELECT landing_dir, row_no, collection_date AS raw_date, tumor_purity AS raw_purity,
         sex_reported AS raw_sex_reported, sex_inferred AS raw_sex_inferred,
         {_strip("sample_id")} AS sample_id, {_strip("batch_id")} AS batch_id,
         nullif({_strip("patient_id")}, '') AS patient_id,
         {_date("date_text")} AS collection_date,
         nullif(lower({_strip("tissue")}), '') AS tissue,
         nullif({_strip("diagnosis")}, '') AS diagnosis,
         nullif({_strip("disease_group")}, '') AS disease_group,
         CAST({_purity("tumor_purity")} AS FLOAT) AS tumor_purity,
         {_sex("sex_reported")} AS sex_reported, {_sex("sex_inferred")} AS sex_inferred,
         {_platform("sequencing_platform")} AS sequencing_platform,
         nullif(upper({_strip("qc_status")}), '') AS qc_status,
         nullif({_strip("notes")}, '') AS notes,
         nullif({_strip("library_prep")}, '') AS library_prep,
         contains(tumor_purity, '%') AS was_percent
  FROM m0),
m2 AS (
  SELECT *, CAST({_COMPLETENESS} AS INTEGER) AS completeness,
         row_number() OVER (PARTITION BY landing_dir, sample_id, batch_id
                            ORDER BY {_COMPLETENESS} DESC, was_percent, row_no) AS rk,
         count(*) OVER (PARTITION BY landing_dir, sample_id, batch_id) AS n_rows
  FROM m1),
clean AS (SELECT landing_dir, {", ".join(SAMPLE_COLS)} FROM m2 WHERE rk = 1)"""


def _with(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body.strip() + "\n"


clean_text_fields = _with("""
SELECT landing_dir, row_no, sample_id, batch_id, patient_id, tissue, diagnosis, disease_group,
       notes, library_prep FROM m1""", MANIFEST_CTE)

normalize_dates = _with("SELECT landing_dir, row_no, raw_date, collection_date FROM m1",
                        MANIFEST_CTE)

normalize_purity = _with("""
SELECT landing_dir, row_no, raw_purity, tumor_purity, was_percent FROM m1""", MANIFEST_CTE)

normalize_sex = _with("SELECT landing_dir, row_no, sex_reported, sex_inferred FROM m1",
                      MANIFEST_CTE)

normalize_platform = _with("SELECT landing_dir, row_no, sequencing_platform FROM m1",
                           MANIFEST_CTE)

normalize_qc_status = _with("SELECT landing_dir, row_no, qc_status FROM m1", MANIFEST_CTE)

score_completeness = _with("SELECT landing_dir, row_no, completeness FROM m2", MANIFEST_CTE)

dedupe_best_record = _with("""
SELECT landing_dir, sample_id, batch_id, row_no, n_rows FROM m2 WHERE rk = 1""", MANIFEST_CTE)

clean_manifest = _with("SELECT * FROM clean", MANIFEST_CTE)

duplicate_manifest_keys = _with("""
SELECT landing_dir, sample_id, batch_id, count(*) AS n_rows FROM m1
GROUP BY landing_dir, sample_id, batch_id HAVING count(*) > 1""", MANIFEST_CTE)

unparsed_manifest_values = _with(f"""
SELECT landing_dir, row_no, 'collection_date' AS field, raw_date AS raw_value FROM m1
WHERE {_strip("raw_date")} <> '' AND collection_date IS NULL
UNION ALL
SELECT landing_dir, row_no, 'tumor_purity', raw_purity FROM m1
WHERE {_strip("raw_purity")} <> '' AND tumor_purity IS NULL
UNION ALL
SELECT landing_dir, row_no, 'sex_reported', raw_sex_reported FROM m1
WHERE {_strip("raw_sex_reported")} <> '' AND sex_reported IS NULL
UNION ALL
SELECT landing_dir, row_no, 'sex_inferred', raw_sex_inferred FROM m1
WHERE {_strip("raw_sex_inferred")} <> '' AND sex_inferred IS NULL""", MANIFEST_CTE)


# --- VCF lines --------------------------------------------------------------------------

def _info(key: str) -> str:
    """The last INFO entry with this key, as a struct {k, v}, or NULL."""
    return f"list_filter(info_rev, lambda e: e.k = '{key}')[1]"


def _fmt(key: str) -> str:
    return (f"(CASE WHEN list_contains(fmt_keys, '{key}') "
            f"THEN list_reverse(fmt_vals)[list_position(list_reverse(fmt_keys), '{key}')] END)")


_KEY = _strip("split_part(p, '=', 1)")
_PART = _strip("p")
# One INFO part as {k, v}: k stripped, v unstripped; a bare key has v NULL.
_ENTRY = (f"{{'k': CASE WHEN contains(p, '=') THEN {_KEY} WHEN {_PART} <> '' THEN {_PART} END, "
          "'v': CASE WHEN contains(p, '=') THEN substr(p, strpos(p, '=') + 1) END}")

VCF_CTE = f"""
v0 AS (
  SELECT landing_dir, file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM vcf_lines WHERE suffix(file_name, '.somatic.vcf')),
v1 AS (
  SELECT *, (text <> '' AND NOT starts_with(text, '#')) AS is_data,
         CASE WHEN text <> '' AND NOT starts_with(text, '#') THEN string_split(text, chr(9)) END AS f
  FROM v0),
v2 AS (
  SELECT *, CAST(len(f) AS INTEGER) AS n_columns,
         CASE WHEN len(f) >= 10 THEN string_split(f[9], ':') END AS fmt_keys,
         CASE WHEN len(f) >= 10 THEN string_split(f[10], ':') END AS fmt_vals,
         CASE WHEN len(f) = 10 THEN list_reverse(list_filter(
           list_transform(string_split(f[8], ';'), lambda p: {_ENTRY}),
           lambda e: e.k IS NOT NULL)) END AS info_rev
  FROM v1),
v3 AS (
  SELECT *, CAST(len(fmt_keys) AS INTEGER) AS n_format_keys,
         CAST(len(fmt_vals) AS INTEGER) AS n_sample_values,
         coalesce(n_columns = 10 AND len(fmt_keys) = len(fmt_vals), false) AS good,
         {_info("CALLER")} AS e_caller, {_info("HOTSPOT")} AS e_hot, {_info("CSQ")} AS e_csq,
         {_info("MAX_POP_AF")}.v AS i_max_pop_af, {_info("CCF")}.v AS i_ccf,
         {_info("GNOMAD_AF_POPMAX")}.v AS i_gnomad,
         {_fmt("GT")} AS gt, {_fmt("AD")} AS ad_raw, {_fmt("DP")} AS dp_raw, {_fmt("VAF")} AS vaf_raw
  FROM v2),
v4 AS (
  SELECT *,
         string_split(coalesce(e_csq.v, ''), '|') AS csq,
         CASE WHEN strpos(ad_raw, ',') > 0 THEN left(ad_raw, strpos(ad_raw, ',') - 1) END AS ad0,
         CASE WHEN strpos(ad_raw, ',') > 0 THEN substr(ad_raw, strpos(ad_raw, ',') + 1) END AS ad1
  FROM v3),
v5 AS (
  SELECT landing_dir, file_name, line_no, line, is_data, n_columns, n_format_keys,
         n_sample_values, good,
         f[1] AS chrom, {_int("f[2]", "BIGINT")} AS pos,
         CASE WHEN f[3] <> '.' THEN f[3] END AS vcf_id, f[4] AS ref, f[5] AS alt,
         CAST({_num("f[6]")} AS FLOAT) AS qual, f[7] AS filter,
         CASE WHEN e_caller IS NOT NULL THEN coalesce(e_caller.v, 'true') END AS caller,
         CAST({_num("i_max_pop_af")} AS FLOAT) AS max_pop_af,
         coalesce(e_hot IS NOT NULL AND (e_hot.v IS NULL OR e_hot.v <> ''), false) AS hotspot,
         CAST({_num("i_ccf")} AS FLOAT) AS ccf,
         CAST({_num("i_gnomad")} AS FLOAT) AS gnomad_af_popmax,
         nullif(csq[1], '') AS gene, nullif(csq[2], '') AS consequence,
         nullif(csq[3], '') AS impact, nullif(csq[4], '') AS hgvsc, nullif(csq[5], '') AS hgvsp,
         nullif(csq[6], '') AS exon, nullif(csq[7], '') AS mane_select,
         gt,
         CASE WHEN {_is_int("ad0")} AND {_is_int("ad1")} AND {_int("ad0")} IS NOT NULL
              AND {_int("ad1")} IS NOT NULL THEN {_int("ad0")} END AS ad_ref,
         CASE WHEN {_is_int("ad0")} AND {_is_int("ad1")} AND {_int("ad0")} IS NOT NULL
              AND {_int("ad1")} IS NOT NULL THEN {_int("ad1")} END AS ad_alt,
         {_int("dp_raw")} AS dp,
         coalesce({_is_int("dp_raw")} AND {_int("dp_raw")} IS NULL, false) AS dp_overflow,
         CAST({_frac(_num("vaf_raw"))} AS FLOAT) AS vaf,
         coalesce(n_columns = 10 AND e_csq IS NOT NULL AND e_csq.v IS NULL, false)
         OR (good AND NOT ({_is_int("f[2]")} AND {_int("f[2]", "BIGINT")} IS NOT NULL))
         OR (good AND {_is_int("dp_raw")} AND {_int("dp_raw")} IS NULL)
         OR (good AND {_is_int("ad0")} AND {_is_int("ad1")}
             AND ({_int("ad0")} IS NULL OR {_int("ad1")} IS NULL)) AS fatal
  FROM v4),
status AS (
  SELECT landing_dir, file_name, count(*) AS n_lines, count_if(is_data) AS n_data_lines,
         count_if(is_data AND NOT good) AS n_rejected,
         min(CASE WHEN fatal THEN line_no END) AS first_fatal_line,
         bool_or(starts_with(line, '##fileformat=VCFv4')) AS has_fileformat,
         bool_or(starts_with(line, '#CHROM')) AS has_column_header
  FROM v5 GROUP BY landing_dir, file_name),
decoded AS (
  SELECT v5.landing_dir, v5.file_name, line_no, split_part(v5.file_name, '.', 1) AS sample_id,
         v5.landing_dir AS batch_id, chrom, pos, vcf_id, ref, alt, qual, filter, caller,
         max_pop_af, hotspot, ccf, gnomad_af_popmax, gene, consequence, impact, hgvsc, hgvsp,
         exon, mane_select, gt, ad_ref, ad_alt, dp, vaf
  FROM v5 JOIN status USING (landing_dir, file_name)
  WHERE good AND first_fatal_line IS NULL)"""

_LINE = "landing_dir, file_name, line_no"

reject_malformed_rows = _with(f"""
SELECT {_LINE}, n_columns, CASE WHEN n_columns <> 10 THEN 'columns' ELSE 'format' END AS reason,
       n_format_keys, n_sample_values FROM v5 WHERE is_data AND NOT good""", VCF_CTE)

decode_site_fields = _with(f"""
SELECT {_LINE}, chrom, pos, vcf_id, ref, alt, qual, filter FROM v5
WHERE good AND pos IS NOT NULL""", VCF_CTE)

decode_info = _with(f"""
SELECT {_LINE}, e.k AS info_key, e.v AS info_value FROM (
  SELECT {_LINE}, unnest(info_rev) AS e, generate_subscripts(info_rev, 1) AS i, info_rev
  FROM v2 WHERE is_data AND n_columns = 10)
WHERE i = 1 OR NOT list_contains(list_transform(info_rev[1:i - 1], lambda x: x.k), e.k)""", VCF_CTE)

extract_info_annotations = _with(f"""
SELECT {_LINE}, caller, max_pop_af, ccf, gnomad_af_popmax, hotspot FROM v5
WHERE is_data AND n_columns = 10""", VCF_CTE)

decode_consequence = _with(f"""
SELECT {_LINE}, gene, consequence, impact, hgvsc, hgvsp, exon, mane_select
FROM v5 JOIN v4 USING (landing_dir, file_name, line_no)
WHERE v5.is_data AND v5.n_columns = 10 AND NOT (v4.e_csq IS NOT NULL AND v4.e_csq.v IS NULL)""",
                           VCF_CTE)

decode_genotype = _with(f"SELECT {_LINE}, gt, dp, dp_overflow FROM v5 WHERE good", VCF_CTE)

split_allele_depth = _with(f"SELECT {_LINE}, ad_ref, ad_alt FROM v5 WHERE good", VCF_CTE)

normalize_vaf = _with(f"SELECT {_LINE}, vaf FROM v5 WHERE good", VCF_CTE)

isolate_failed_files = _with("""
SELECT landing_dir, file_name, split_part(file_name, '.', 1) AS sample_id, first_fatal_line,
       n_data_lines AS n_lines FROM status WHERE first_fatal_line IS NOT NULL""", VCF_CTE)

decode_vcf = _with("SELECT * FROM decoded", VCF_CTE)

file_decode_counts = _with("""
SELECT landing_dir, file_name, n_data_lines, n_rejected,
       CASE WHEN first_fatal_line IS NOT NULL THEN 0 ELSE n_data_lines - n_rejected END
       AS n_decoded, first_fatal_line IS NOT NULL AS failed FROM status""", VCF_CTE)

dead_letter_rows = _with(f"""
SELECT {_LINE}, line,
       CASE WHEN first_fatal_line IS NOT NULL THEN 'failed_file' ELSE 'malformed' END AS reason
FROM v5 JOIN status USING (landing_dir, file_name)
WHERE is_data AND (first_fatal_line IS NOT NULL OR NOT good)""", VCF_CTE)

_VARIANT_VALUES = ("sample_id, batch_id, chrom, pos, vcf_id, ref, alt, qual, filter, caller, "
                   "max_pop_af, hotspot, ccf, gnomad_af_popmax, gene, consequence, impact, hgvsc, "
                   "hgvsp, exon, mane_select, gt, ad_ref, ad_alt, dp, vaf")

merge_batch_layouts = _with(f"""
SELECT {_VARIANT_VALUES}, 'store' AS origin FROM curated_variants
UNION ALL
SELECT {_VARIANT_VALUES}, 'landing' AS origin FROM decoded""", VCF_CTE)

# --- landing reconciliation ----------------------------------------------------------------

LANDING_CTE = """
inv AS (
  SELECT landing_dir, file_name, split_part(file_name, '.', 1) AS sample_id,
         landing_dir AS batch_id, size_bytes, arrived_at
  FROM landing_files WHERE suffix(file_name, '.somatic.vcf')),
ids AS (SELECT DISTINCT landing_dir, sample_id FROM clean),
gated AS (SELECT landing_dir, file_name, sample_id FROM inv
          WHERE (landing_dir, sample_id) IN (SELECT (landing_dir, sample_id) FROM ids)),
offered AS (
  SELECT d.*, row_number() OVER (PARTITION BY sample_id, batch_id, chrom, pos, ref, alt
                                 ORDER BY file_name, line_no) AS rk,
         count(*) OVER (PARTITION BY sample_id, batch_id, chrom, pos, ref, alt) AS n_lines
  FROM decoded d WHERE (landing_dir, file_name) IN (SELECT (landing_dir, file_name) FROM gated))"""

landing_inventory = _with("SELECT * FROM inv", LANDING_CTE.split("ids AS")[0].rstrip().rstrip(","))

files_with_manifest = _with("SELECT * FROM gated", MANIFEST_CTE, VCF_CTE, LANDING_CTE)

orphan_files = _with("""
SELECT landing_dir, file_name, sample_id FROM inv
WHERE (landing_dir, file_name) NOT IN (SELECT (landing_dir, file_name) FROM gated)""",
                     MANIFEST_CTE, VCF_CTE, LANDING_CTE)

samples_without_vcf = _with("""
SELECT landing_dir, sample_id FROM ids
WHERE (landing_dir, sample_id) NOT IN (SELECT (landing_dir, sample_id) FROM inv)""",
                            MANIFEST_CTE, VCF_CTE, LANDING_CTE)

batch_id_mismatches = _with("""
SELECT c.landing_dir, c.sample_id, c.batch_id,
       (c.landing_dir, c.sample_id) IN (SELECT (landing_dir, sample_id) FROM inv) AS has_file
FROM clean c WHERE c.batch_id <> c.landing_dir""", MANIFEST_CTE, VCF_CTE, LANDING_CTE)

validate_vcf_headers = _with("""
SELECT i.landing_dir, i.file_name, coalesce(s.has_fileformat, false) AS has_fileformat,
       coalesce(s.has_column_header, false) AS has_column_header,
       coalesce(s.has_fileformat AND s.has_column_header, false) AS valid
FROM inv i LEFT JOIN status s USING (landing_dir, file_name)""",
                             MANIFEST_CTE, VCF_CTE, LANDING_CTE)

quarantine_rejected_files = _with("""
SELECT * FROM (
  SELECT i.landing_dir, i.file_name,
         CASE WHEN NOT coalesce(s.has_fileformat AND s.has_column_header, false) THEN 'header'
              WHEN s.first_fatal_line IS NOT NULL THEN 'decode' END AS reason,
         coalesce(s.n_lines, 0) AS n_lines
  FROM inv i LEFT JOIN status s USING (landing_dir, file_name))
WHERE reason IS NOT NULL""", MANIFEST_CTE, VCF_CTE, LANDING_CTE)

duplicate_variant_keys = _with("""
SELECT sample_id, batch_id, chrom, pos, ref, alt, n_lines, file_name AS kept_file,
       line_no AS kept_line_no FROM offered WHERE rk = 1 AND n_lines > 1""",
                               MANIFEST_CTE, VCF_CTE, LANDING_CTE)

_COMPARED = ["vcf_id", "qual", "filter", "caller", "max_pop_af", "hotspot", "ccf",
             "gnomad_af_popmax", "gene", "consequence", "impact", "hgvsc", "hgvsp", "exon",
             "mane_select", "gt", "ad_ref", "ad_alt", "dp", "vaf"]

ignored_corrections = _with(f"""
SELECT * FROM (
  SELECT o.sample_id, o.batch_id, o.chrom, o.pos, o.ref, o.alt,
         list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)}],
                     lambda x: x IS NOT NULL) AS differing_columns
  FROM offered o JOIN curated_variants s USING (sample_id, batch_id, chrom, pos, ref, alt)
  WHERE o.rk = 1)
WHERE len(differing_columns) > 0""", MANIFEST_CTE, VCF_CTE, LANDING_CTE)

apply_redeliveries = _with(f"""
SELECT sample_id, batch_id, chrom, pos, ref, alt, change, before AS vaf_before,
       CASE change WHEN 'kept' THEN before WHEN 'withdrawn' THEN NULL ELSE after END AS vaf_after
FROM (
  SELECT sample_id, batch_id, chrom, pos, ref, alt, s.vaf AS before, o.vaf AS after,
         CASE WHEN s.pos IS NULL THEN 'inserted'
              WHEN o.pos IS NOT NULL
                THEN CASE WHEN {" OR ".join(f"o.{c} IS DISTINCT FROM s.{c}" for c in _COMPARED)}
                          THEN 'corrected' ELSE 'kept' END
              WHEN (sample_id, batch_id) IN (SELECT (sample_id, batch_id) FROM offered)
               AND (sample_id, batch_id) NOT IN (SELECT (split_part(file_name, '.', 1), landing_dir)
                                                 FROM status WHERE first_fatal_line IS NOT NULL)
                THEN 'withdrawn' ELSE 'kept' END AS change
  FROM curated_variants s FULL JOIN (SELECT * FROM offered WHERE rk = 1) o
       USING (sample_id, batch_id, chrom, pos, ref, alt))""", MANIFEST_CTE, VCF_CTE, LANDING_CTE)

# --- the store after ingesting every landing directory ---------------------------------------

STORE_CTE = f"""
new_samples AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, batch_id ORDER BY landing_dir) AS srk
    FROM clean)
  WHERE srk = 1 AND (sample_id, batch_id) NOT IN
        (SELECT (sample_id, batch_id) FROM curated_samples)),
samples AS (
  SELECT {", ".join(SAMPLE_COLS)} FROM curated_samples
  UNION ALL SELECT {", ".join(SAMPLE_COLS)} FROM new_samples),
new_variants AS (
  SELECT * FROM offered WHERE rk = 1 AND (sample_id, batch_id, chrom, pos, ref, alt) NOT IN
        (SELECT (sample_id, batch_id, chrom, pos, ref, alt) FROM curated_variants)),
variants AS (
  SELECT {_VARIANT_VALUES} FROM curated_variants
  UNION ALL SELECT {_VARIANT_VALUES} FROM new_variants)"""

_ALL = (MANIFEST_CTE, VCF_CTE, LANDING_CTE, STORE_CTE)


def _rnd(x: str, d: int) -> str:
    return f"(sign({x}) * floor(abs({x}) * 1e{d} + 0.5) / 1e{d})"


ingest_summary = _with("""
SELECT d.landing_dir,
  CAST((SELECT count(*) FROM clean c WHERE c.landing_dir = d.landing_dir) AS BIGINT) AS sample_rows,
  CAST((SELECT count(*) FROM new_samples n WHERE n.landing_dir = d.landing_dir) AS BIGINT)
    AS samples_inserted,
  CAST((SELECT count(*) FROM inv i WHERE i.landing_dir = d.landing_dir) AS BIGINT) AS files_found,
  CAST((SELECT count(*) FROM inv i WHERE i.landing_dir = d.landing_dir
         AND (i.landing_dir, i.file_name) NOT IN (SELECT (landing_dir, file_name) FROM gated))
     + (SELECT count(*) FROM status s WHERE s.landing_dir = d.landing_dir
         AND s.first_fatal_line IS NOT NULL
         AND (s.landing_dir, s.file_name) IN (SELECT (landing_dir, file_name) FROM gated))
       AS BIGINT) AS files_skipped,
  CAST((SELECT count(*) FROM offered o WHERE o.landing_dir = d.landing_dir) AS BIGINT)
    AS variants_decoded,
  CAST((SELECT count(*) FROM new_variants n WHERE n.landing_dir = d.landing_dir) AS BIGINT)
    AS variants_inserted,
  CAST((SELECT count(*) FROM clean c WHERE c.landing_dir = d.landing_dir
         AND c.batch_id <> c.landing_dir) AS BIGINT) AS batch_id_mismatches
FROM (SELECT DISTINCT landing_dir FROM manifest_rows) d""", *_ALL)

variants_with_samples = _with("""
SELECT v.sample_id, v.batch_id, v.chrom, v.pos, v.ref, v.alt, v.gene, v.impact, v.filter, v.vaf,
       s.patient_id, s.tissue, s.disease_group, s.tumor_purity, s.qc_status, s.library_prep
FROM variants v JOIN samples s USING (sample_id, batch_id)""", *_ALL)

variants_with_samples_any_batch = _with("""
SELECT v.sample_id, v.batch_id AS variant_batch_id, v.chrom, v.pos, v.ref, v.alt,
       s.batch_id AS sample_batch_id, v.gene, v.filter, v.vaf, s.tissue, s.qc_status
FROM variants v JOIN samples s ON v.sample_id = s.sample_id""", *_ALL)

gene_carriers = _with("""
SELECT s.sample_id, s.tissue, s.diagnosis, CAST(round(s.tumor_purity, 2) AS FLOAT) AS tumor_purity,
       v.consequence, v.hgvsp, CAST(round(v.vaf, 4) AS FLOAT) AS vaf
FROM variants v JOIN samples s USING (sample_id, batch_id)
WHERE v.gene = 'KRAS' AND v.filter = 'PASS'
ORDER BY v.vaf DESC NULLS LAST""", *_ALL)

gene_summary = _with(f"""
SELECT gene, count(DISTINCT sample_id) AS n_samples, count(*) AS n_variants,
       {_rnd("avg(vaf)", 4)} AS mean_vaf
FROM variants WHERE filter = 'PASS' GROUP BY gene
ORDER BY n_samples DESC, n_variants DESC, gene ASC NULLS LAST""", *_ALL)

high_impact_variants = _with("""
SELECT s.sample_id, s.tissue, s.disease_group, v.gene, v.consequence, v.hgvsp,
       CAST(round(v.vaf, 4) AS FLOAT) AS vaf, v.hotspot, v.caller
FROM variants v JOIN samples s USING (sample_id, batch_id)
WHERE v.impact = 'HIGH' AND v.filter = 'PASS' AND s.qc_status = 'PASS'
ORDER BY v.vaf DESC NULLS LAST""", *_ALL)

top_genes = _with("""
SELECT gene, count(*) AS n_variants FROM variants GROUP BY gene
ORDER BY n_variants DESC, gene ASC NULLS LAST LIMIT 10""", *_ALL)

patients_with_gene_by_tissue = _with("""
SELECT s.tissue, count(DISTINCT s.patient_id) AS n_patients, count(DISTINCT v.sample_id) AS n_samples
FROM variants v JOIN samples s USING (sample_id, batch_id)
WHERE v.gene = 'TP53' AND v.filter = 'PASS' GROUP BY s.tissue
ORDER BY n_patients DESC, s.tissue ASC NULLS LAST""", *_ALL)

gene_by_tissue_counts = _with("""
SELECT v.gene, s.tissue, count(DISTINCT v.sample_id) AS n_samples, count(*) AS n_variants
FROM variants v JOIN samples s USING (sample_id, batch_id)
WHERE v.filter = 'PASS' GROUP BY v.gene, s.tissue""", *_ALL)

recurrent_variants = _with("""
SELECT chrom, pos, ref, alt, count(DISTINCT sample_id) AS n_samples, count(*) AS n_variants,
       coalesce(list_sort(list_distinct(list(gene) FILTER (WHERE gene IS NOT NULL))), [])
         AS genes
FROM variants WHERE filter = 'PASS' GROUP BY chrom, pos, ref, alt
HAVING count(DISTINCT sample_id) >= 2""", *_ALL)

variants_per_sample = _with("""
SELECT s.sample_id, s.batch_id, count(v.sample_id) AS n_variants,
       coalesce(count_if(v.filter = 'PASS'), 0) AS n_pass
FROM samples s LEFT JOIN variants v USING (sample_id, batch_id)
GROUP BY s.sample_id, s.batch_id""", *_ALL)

resequenced_samples = _with("""
SELECT sample_id, count(DISTINCT batch_id) AS n_batches, list_sort(list_distinct(list(batch_id)))
       AS batches
FROM samples GROUP BY sample_id HAVING count(DISTINCT batch_id) >= 2""", *_ALL)

sex_discordance = _with("""
SELECT sample_id, batch_id, sex_reported, sex_inferred FROM samples
WHERE sex_reported IS NOT NULL AND sex_inferred IS NOT NULL AND sex_reported <> sex_inferred""",
                        *_ALL)

researcher_view = _with("""
SELECT sample_id, batch_id, collection_date, tissue, diagnosis, disease_group, tumor_purity,
       sex_reported, sex_inferred, sequencing_platform, qc_status, library_prep FROM samples""",
                        *_ALL)

batch_row_counts = _with("""
SELECT 'samples' AS table_name, batch_id, count(*) AS n_rows FROM samples GROUP BY batch_id
UNION ALL SELECT 'samples', NULL, count(*) FROM samples
UNION ALL SELECT 'variants', batch_id, count(*) FROM variants GROUP BY batch_id
UNION ALL SELECT 'variants', NULL, count(*) FROM variants""", *_ALL)

fraction_range_check = _with("""
SELECT (SELECT count(*) FROM variants WHERE vaf < 0 OR vaf > 1) AS vaf_out_of_range,
       (SELECT count(*) FROM samples WHERE tumor_purity < 0 OR tumor_purity > 1)
         AS purity_out_of_range""", *_ALL)

batch_field_coverage = _with("""
SELECT coalesce(s.batch_id, v.batch_id) AS batch_id,
       coalesce(s.n_samples, 0) AS n_samples, coalesce(s.library_prep_nulls, 0) AS library_prep_nulls,
       coalesce(v.n_variants, 0) AS n_variants, coalesce(v.ccf_nulls, 0) AS ccf_nulls,
       coalesce(v.gnomad_af_popmax_nulls, 0) AS gnomad_af_popmax_nulls,
       coalesce(v.mane_select_nulls, 0) AS mane_select_nulls
FROM (SELECT batch_id, count(*) AS n_samples, count_if(library_prep IS NULL) AS library_prep_nulls
      FROM samples GROUP BY batch_id) s
FULL JOIN (SELECT batch_id, count(*) AS n_variants, count_if(ccf IS NULL) AS ccf_nulls,
                  count_if(gnomad_af_popmax IS NULL) AS gnomad_af_popmax_nulls,
                  count_if(mane_select IS NULL) AS mane_select_nulls
           FROM variants GROUP BY batch_id) v ON s.batch_id = v.batch_id""", *_ALL)

# Queries with reference SQL, by job name.
# --- places on the genome, and what occurs together ------------------------------------------

_CHR = "'chr' || regexp_replace(chrom, '^chr', '')"
_CARRIERS = f"""
carriers AS (SELECT DISTINCT {_CHR} AS chrom, pos, ref, alt, sample_id FROM variants
             WHERE filter = 'PASS')"""

cohort_callable_depth = f"""
WITH r AS (SELECT DISTINCT sample_id, {_CHR} AS chrom, start_pos, end_pos FROM callable_regions
           WHERE start_pos < end_pos),
merged AS (
  SELECT sample_id, chrom, min(start_pos) AS s, max(end_pos) AS e FROM (
    SELECT *, sum(opens) OVER (PARTITION BY sample_id, chrom ORDER BY start_pos, end_pos) AS run FROM (
      SELECT *, CASE WHEN start_pos <= max(end_pos) OVER (
                  PARTITION BY sample_id, chrom ORDER BY start_pos, end_pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM r))
  GROUP BY sample_id, chrom, run),
edges AS (
  SELECT chrom, place, sum(step) AS step FROM (
    SELECT chrom, s AS place, 1 AS step FROM merged UNION ALL SELECT chrom, e, -1 FROM merged)
  GROUP BY chrom, place HAVING sum(step) <> 0)
SELECT * FROM (
  SELECT chrom, place AS start_pos, lead(place) OVER (PARTITION BY chrom ORDER BY place) AS end_pos,
         CAST(sum(step) OVER (PARTITION BY chrom ORDER BY place) AS BIGINT) AS n_samples FROM edges)
WHERE n_samples > 0"""

hotspot_callability = _with(f"""
SELECT chrom, pos, ref, alt, n_carriers, n_callable, n - n_carriers - n_callable AS n_unknown,
       n_carriers / (n_carriers + n_callable) AS carrier_share
FROM (
  SELECT s.*, (SELECT count(DISTINCT sample_id) FROM samples) AS n,
         (SELECT count(DISTINCT r.sample_id) FROM regions r
          WHERE r.chrom = s.chrom AND r.start_pos < s.pos AND s.pos <= r.end_pos
            AND (r.sample_id, s.chrom, s.pos, s.ref, s.alt) NOT IN
                (SELECT (sample_id, chrom, pos, ref, alt) FROM carriers)) AS n_callable
  FROM (SELECT chrom, pos, ref, alt, count(*) AS n_carriers FROM carriers
        WHERE sample_id IN (SELECT sample_id FROM samples)
        GROUP BY ALL HAVING count(*) > 1) s)""", *_ALL, _CARRIERS, f"""
regions AS (SELECT DISTINCT sample_id, {_CHR} AS chrom, start_pos, end_pos FROM callable_regions
            WHERE (sample_id, batch_id) IN (SELECT (sample_id, batch_id) FROM variants)
              AND sample_id IN (SELECT sample_id FROM samples))""")

mutation_clusters = _with(f"""
SELECT sample_id, batch_id, chrom, min(pos) AS start_pos, max(pos) AS end_pos,
       count(*) AS n_positions, CAST(sum(n) AS BIGINT) AS n_variants,
       (max(pos) - min(pos)) / (count(*) - 1) AS mean_gap
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY sample_id, batch_id, chrom ORDER BY pos) AS run FROM (
    SELECT *, CASE WHEN pos - lag(pos) OVER (PARTITION BY sample_id, batch_id, chrom ORDER BY pos)
                     <= 1000 THEN 0 ELSE 1 END AS opens
    FROM (SELECT sample_id, batch_id, {_CHR} AS chrom, pos, count(DISTINCT (ref, alt)) AS n
          FROM variants WHERE filter = 'PASS' GROUP BY ALL)))
GROUP BY sample_id, batch_id, chrom, run HAVING count(*) > 1""", *_ALL)

nearest_recurrent_site = _with(f"""
SELECT sample_id, batch_id, chrom, pos, ref, alt, nearest_pos, nearest_pos - pos AS distance
FROM (
  SELECT v.*, CASE WHEN a.at IS NULL OR v.pos - b.at <= a.at - v.pos THEN b.at ELSE a.at END
              AS nearest_pos
  FROM (SELECT *, {_CHR} AS bare FROM variants) v
  ASOF LEFT JOIN recurrent b ON b.chrom = v.bare AND b.at <= v.pos
  ASOF LEFT JOIN recurrent a ON a.chrom = v.bare AND a.at >= v.pos)""", *_ALL, _CARRIERS, """
recurrent AS (SELECT DISTINCT chrom, pos AS at FROM (
  SELECT chrom, pos FROM carriers GROUP BY chrom, pos, ref, alt HAVING count(*) > 1))""")

sample_matches = _with("""
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, any_value(m.n) AS n_a, any_value(o.n) AS n_b,
       count(*) AS n_shared, count(*) / (any_value(m.n) + any_value(o.n) - count(*)) AS similarity
FROM carriers a JOIN carriers b USING (chrom, pos, ref, alt)
JOIN sizes m ON m.sample_id = a.sample_id JOIN sizes o ON o.sample_id = b.sample_id
WHERE a.sample_id < b.sample_id AND (a.sample_id, b.sample_id) NOT IN (
  SELECT (x.sample_id, y.sample_id) FROM samples x JOIN samples y USING (patient_id))
GROUP BY ALL HAVING count(*) / (any_value(m.n) + any_value(o.n) - count(*)) >= 0.1""",
                       *_ALL, _CARRIERS, """
sizes AS (SELECT sample_id, count(*) AS n FROM carriers GROUP BY sample_id)""")

cohort_rollup = _with("""
SELECT CASE grouping(disease_group, tissue) WHEN 0 THEN 'tissue' WHEN 1 THEN 'disease_group'
       ELSE 'cohort' END AS level, disease_group, tissue, NULL AS gene,
       count(DISTINCT sample_id) AS n_samples, count(DISTINCT patient_id) AS n_patients
FROM samples GROUP BY ROLLUP (disease_group, tissue)
UNION ALL
SELECT 'gene', disease_group, tissue, gene, count(DISTINCT sample_id), count(DISTINCT patient_id)
FROM samples JOIN (SELECT sample_id, batch_id, gene FROM variants WHERE filter = 'PASS')
     USING (sample_id, batch_id)
GROUP BY disease_group, tissue, gene""", *_ALL)

_BASES = "^[ACGTNacgtn]+$"
normalized_variants = _with(f"""
SELECT sample_id, batch_id, chrom, pos, ref, alt, CAST(i AS INTEGER) AS allele_no, pos + head AS norm_pos,
       substring(r, head + 1) AS norm_ref, substring(a, head + 1) AS norm_alt
FROM (
  SELECT *, CASE WHEN bases THEN (SELECT coalesce(min(k) - 1, greatest(least(length(r), length(a)) - 1, 0))
                       FROM (SELECT unnest(range(1, least(length(r), length(a)))) AS k)
                       WHERE substring(r, k, 1) <> substring(a, k, 1)) ELSE 0 END AS head
  FROM (
    SELECT * REPLACE (left(r, length(r) - tail) AS r, left(a, length(a) - tail) AS a) FROM (
      SELECT *, CASE WHEN bases THEN (SELECT coalesce(min(k) - 1, greatest(least(length(r), length(a)) - 1, 0))
                           FROM (SELECT unnest(range(1, least(length(r), length(a)))) AS k)
                           WHERE substring(r, -k, 1) <> substring(a, -k, 1)) ELSE 0 END AS tail
      FROM (
        SELECT *, CASE WHEN bases THEN upper(ref) ELSE ref END AS r,
               CASE WHEN bases THEN upper(part) ELSE part END AS a
        FROM (SELECT *, regexp_matches(ref, '{_BASES}') AND regexp_matches(part, '{_BASES}') AS bases
              FROM (SELECT *, unnest(string_split(alt, ',')) AS part,
                           generate_subscripts(string_split(alt, ','), 1) AS i FROM variants)
              WHERE part <> '')))))""", *_ALL)

REFERENCE_SQL = {name: value for name, value in dict(globals()).items()
                 if not name.startswith("_") and name.islower() and isinstance(value, str)}
