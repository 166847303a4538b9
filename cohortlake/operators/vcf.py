"""VCF decoding: raw text lines to typed variant rows, as staged projections.

Input is a DataFrame of raw lines (``schemas.VCF_LINES``: landing_dir, file_name,
line_no, line), whether read from files or held in a table. Only files named
``*.somatic.vcf`` count. Every decoder is safe on every line, since Catalyst may
evaluate expressions before a filter: nothing here throws on malformed input.

A line is *data* when, after dropping one final CR, it is not empty and does not
start with '#'. A data line is *good* when it has exactly 10 tab-separated
fields and its FORMAT and sample columns split into equally many ':' parts. A
file *fails* as a whole when any line is fatal (see ``parsed_lines``); a failed
file contributes no variant row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import (
    blank, fraction, is_integer, strip, strip_between, to_double, to_int, to_long,
)
from cohortlake.operators.joins import broadcast_if_small
from cohortlake.schemas import VCF_SUFFIX
from cohortlake.session import scratch_root, stage

LINE_ID = ["landing_dir", "file_name", "line_no"]
FILE_ID = ["landing_dir", "file_name"]

# CSQ sub-fields, by position in the pipe-separated annotation.
CSQ_FIELDS = ["gene", "consequence", "impact", "hgvsc", "hgvsp", "exon", "mane_select"]

# INFO keys read into their own columns, by output column.
INFO_NUMBERS = {"max_pop_af": "MAX_POP_AF", "ccf": "CCF", "gnomad_af_popmax": "GNOMAD_AF_POPMAX"}


def sample_of(file_name: Column) -> Column:
    """Sample id of a VCF file: its name up to the first dot."""
    return F.substring_index(file_name, ".", 1)


def _drop_final_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _last_value(keys_rev: Column, vals_rev: Column, key: str) -> Column:
    """The value of the last occurrence of ``key``; NULL without one."""
    return F.get(vals_rev, (F.array_position(keys_rev, F.lit(key)) - 1).cast("int"))


def _info_text(info: Column) -> Column:
    """INFO with ';' before and after each part, and its keys stripped."""
    text = F.concat(F.lit(";"), info, F.lit(";"))
    return F.when(info.rlike("[^!-~]"), strip_between(text, ";", "=")).otherwise(text)


def _info_value(text: Column, key: str) -> tuple[Column, Column]:
    """(bare, value) of the last part with ``key`` in ``_info_text``; only one without '=' is bare."""
    named, flag = F.lit(f";{key}="), F.lit(f";{key};")
    bare = F.contains(text, flag) & (F.octet_length(F.substring_index(text, f";{key};", -1))
                                     < F.octet_length(F.substring_index(text, f";{key}=", -1)))
    value = F.substring_index(F.substring_index(text, f";{key}=", -1), ";", 1)
    return bare, F.when(F.contains(text, named) & ~bare, value)


def _info_entries(info: Column) -> Column:
    """INFO parts as (k, v) structs: k stripped, v unstripped; a bare key has v NULL."""
    def entry(p: Column) -> Column:
        has_eq = F.instr(p, "=") > 0
        k = F.when(has_eq, strip(F.substring_index(p, "=", 1))).when(strip(p) != "", strip(p))
        v = F.when(has_eq, p.substr(F.instr(p, "=") + 1, F.lit(2147483647)))
        return F.struct(k.alias("k"), v.alias("v"))
    return F.filter(F.transform(F.split(info, ";", -1), entry), lambda e: e["k"].isNotNull())


def _split_lines(lines: DataFrame) -> DataFrame:
    """Somatic VCF lines with their text, tab fields and data/header flags."""
    line = F.col("line")
    marks = [F.when(line.startswith(m), m) for m in ("##fileformat=VCFv4", "#CHROM")]
    return (lines.filter(F.col("file_name").endswith(VCF_SUFFIX))
            .select(*LINE_ID, "line", _drop_final_cr(line).alias("text"),
                    F.coalesce(*marks, F.lit("")).alias("header_mark"),
                    (~F.call_function("is_valid_utf8", line)).alias("bad_encoding"))
            .withColumn("is_data", (F.col("text") != "") & ~F.col("text").startswith("#"))
            .withColumn("fields", F.when(F.col("is_data"), F.split("text", "\t", -1)))
            .withColumn("n_columns", F.size("fields").cast("int")))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every somatic VCF line with all decoded values and validity flags.

    Fatal (the whole file fails): a 10-column data line whose INFO holds CSQ as
    a bare flag; a good line whose POS is not an integer fitting 64 bits; a good
    line whose DP, or an AD pair, holds an integer beyond 32 bits; any line that
    is not valid UTF-8.
    """
    f = [F.get(F.col("fields"), i) for i in range(10)]
    ten = F.col("n_columns") == 10
    wide = F.col("n_columns") >= 10
    s1 = _split_lines(lines).select(
        "*",
        F.when(wide, F.split(f[8], ":", -1)).alias("fmt_keys"),
        F.when(wide, F.split(f[9], ":", -1)).alias("fmt_vals"),
        F.when(ten, f[7]).alias("f_info"),
        F.when(ten, _info_text(f[7])).alias("info_text"),
        *[f[i].alias(n) for i, n in enumerate(
            ["f_chrom", "f_pos", "f_id", "f_ref", "f_alt", "f_qual", "f_filter"])],
    )
    n_keys = F.size("fmt_keys").cast("int")
    n_vals = F.size("fmt_vals").cast("int")
    s2 = s1.select(
        "*",
        F.when(wide, n_keys).alias("n_format_keys"),
        F.when(wide, n_vals).alias("n_sample_values"),
        F.coalesce(ten & (n_keys == n_vals), F.lit(False)).alias("good"),
        _info_entries(F.col("f_info")).alias("info"),
        F.reverse("fmt_keys").alias("fmt_keys_rev"),
        F.reverse("fmt_vals").alias("fmt_vals_rev"),
    )

    def info(key: str) -> tuple[Column, Column]:
        return _info_value(F.col("info_text"), key)

    def fmt(key: str) -> Column:
        return _last_value(F.col("fmt_keys_rev"), F.col("fmt_vals_rev"), key)

    # Stage 3: the raw text of every value, looked up once.
    caller_bare, caller = info("CALLER")
    hot_bare, hot = info("HOTSPOT")
    csq_bare, csq = info("CSQ")
    s3 = s2.select(
        *LINE_ID, "line", "header_mark", "bad_encoding", "is_data", "n_columns", "n_format_keys",
        "n_sample_values", "good", "info", "f_chrom", "f_pos", "f_id", "f_ref", "f_alt", "f_qual", "f_filter",
        F.when(caller_bare, F.lit("true")).otherwise(caller).alias("caller"),
        *[info(k)[1].alias("i_" + c) for c, k in INFO_NUMBERS.items()],
        F.coalesce(hot_bare | (hot != ""), F.lit(False)).alias("hotspot"),
        csq_bare.alias("csq_flag"),
        F.split(F.coalesce(csq, F.lit("")), r"\|", -1).alias("csq_parts"),
        fmt("GT").alias("gt"),
        F.split(fmt("AD"), ",", 2).alias("ad_parts"),
        fmt("DP").alias("dp_raw"),
        fmt("VAF").alias("vaf_raw"),
    )
    # Stage 4: typed values and validity.
    ad0, ad1 = F.get(F.col("ad_parts"), 0), F.get(F.col("ad_parts"), 1)
    s4 = s3.select(
        "*",
        to_int(ad0).alias("ad0"), to_int(ad1).alias("ad1"),
        to_int(F.col("dp_raw")).alias("dp"),
        to_long(F.col("f_pos")).alias("pos"),
    )
    ad_fits = F.col("ad0").isNotNull() & F.col("ad1").isNotNull()
    ad_overflow = ~ad_fits & is_integer(ad0) & is_integer(ad1)
    dp_overflow = F.col("dp").isNull() & is_integer(F.col("dp_raw"))
    good = F.col("good")
    s5 = s4.select(
        *LINE_ID, "line", "header_mark", "bad_encoding", "is_data", "n_columns", "n_format_keys",
        "n_sample_values", "good", "info",
        F.col("f_chrom").alias("chrom"),
        "pos",
        F.when(F.col("f_id") != ".", F.col("f_id")).alias("vcf_id"),
        F.col("f_ref").alias("ref"),
        F.col("f_alt").alias("alt"),
        to_double(F.col("f_qual")).cast("float").alias("qual"),
        F.col("f_filter").alias("filter"),
        "caller",
        *[to_double(F.col("i_" + c)).cast("float").alias(c) for c in INFO_NUMBERS],
        "hotspot",
        *[blank(F.get(F.col("csq_parts"), i)).alias(c) for i, c in enumerate(CSQ_FIELDS)],
        "gt",
        F.when(ad_fits, F.col("ad0")).alias("ad_ref"),
        F.when(ad_fits, F.col("ad1")).alias("ad_alt"),
        "dp",
        dp_overflow.alias("dp_overflow"),
        fraction(to_double(F.col("vaf_raw"))).cast("float").alias("vaf"),
        F.coalesce(F.col("csq_flag"), F.lit(False)).alias("csq_flag"),
        (good & F.col("pos").isNull()).alias("bad_pos"),
        (good & (dp_overflow | ad_overflow)).alias("depth_overflow"),
    )
    fatal = (F.col("csq_flag") | F.col("bad_pos") | F.col("depth_overflow")
             | F.col("bad_encoding"))
    return s5.withColumn("fatal", F.coalesce(fatal, F.lit(False)))


# --- line-level reports ---------------------------------------------------------

def vcf_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines split on tabs, with sample and batch from the file identity."""
    return (_split_lines(lines).filter("is_data")
            .select(*LINE_ID, sample_of(F.col("file_name")).alias("sample_id"),
                    F.col("landing_dir").alias("batch_id"), "fields"))


def reject_malformed_rows(lines: DataFrame) -> DataFrame:
    """Data lines that are not good, with the column and FORMAT counts."""
    p = parsed_lines(lines)
    return (p.filter(F.col("is_data") & ~F.col("good"))
            .select(*LINE_ID, "n_columns",
                    F.when(F.col("n_columns") != 10, "columns").otherwise("format").alias("reason"),
                    "n_format_keys", "n_sample_values"))


def decode_site_fields(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines).filter(F.col("good") & F.col("pos").isNotNull())
            .select(*LINE_ID, "chrom", "pos", "vcf_id", "ref", "alt", "qual", "filter"))


def decode_info(lines: DataFrame) -> DataFrame:
    """One row per 10-column data line and distinct INFO key; the last duplicate wins."""
    p = parsed_lines(lines).filter(F.col("is_data") & (F.col("n_columns") == 10))
    rows = p.select(*LINE_ID, F.posexplode("info").alias("i", "e"), F.size("info").alias("n"),
                    F.col("info")["k"].alias("keys"))
    later = F.slice(F.col("keys"), F.col("i") + 2, F.greatest(F.col("n") - F.col("i") - 1, F.lit(1)))
    last = ~F.coalesce(F.array_contains(
        F.when(F.col("i") + 1 < F.col("n"), later).otherwise(F.array().cast("array<string>")),
        F.col("e.k")), F.lit(False))
    return rows.filter(last).select(*LINE_ID, F.col("e.k").alias("info_key"),
                                    F.col("e.v").alias("info_value"))


def extract_info_annotations(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines).filter(F.col("is_data") & (F.col("n_columns") == 10))
            .select(*LINE_ID, "caller", "max_pop_af", "ccf", "gnomad_af_popmax", "hotspot"))


def decode_consequence(lines: DataFrame) -> DataFrame:
    return (parsed_lines(lines)
            .filter(F.col("is_data") & (F.col("n_columns") == 10) & ~F.col("csq_flag"))
            .select(*LINE_ID, *CSQ_FIELDS))


def decode_genotype(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).filter("good").select(*LINE_ID, "gt", "dp", "dp_overflow")


def split_allele_depth(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).filter("good").select(*LINE_ID, "ad_ref", "ad_alt")


def normalize_vaf(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).filter("good").select(*LINE_ID, "vaf")


# --- file-level status ------------------------------------------------------------

def file_status(parsed: DataFrame) -> DataFrame:
    """One row per somatic VCF file with at least one line: counts and failure.

    A hash aggregate with map-side partial counts, so a file holding a large
    share of all lines costs no more than its bytes.
    """
    text = F.col("line")
    return parsed.groupBy(*FILE_ID).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("is_data").alias("n_data_lines"),
        F.count_if(F.col("is_data") & ~F.col("good")).alias("n_rejected"),
        F.min(F.when(F.col("fatal"), F.col("line_no"))).alias("first_fatal_line"),
        F.bool_or(text.startswith("##fileformat=VCFv4")).alias("has_fileformat"),
        F.bool_or(text.startswith("#CHROM")).alias("has_column_header"),
    ).withColumn("failed", F.col("first_fatal_line").isNotNull())


def for_loading(parsed: DataFrame) -> DataFrame:
    """The columns of parsed lines that file status, decoding and reports of rejects need.

    Of the text itself, only what marks a header line is left.
    """
    return parsed.select(*LINE_ID, F.col("header_mark").alias("line"), "is_data", "good", "fatal",
                         "n_columns", "n_format_keys", "n_sample_values", *VARIANT_OUT)


def failed_file_ids(parsed: DataFrame) -> DataFrame:
    """Identities of the files with a fatal line, computed once and checkpointed.

    The set holds one short row per failed file. Stored, it is read by the size
    check of the broadcast and by the anti join, instead of both parsing every
    line again.
    """
    scratch_root(parsed.sparkSession)
    return file_status(parsed).filter("failed").select(*FILE_ID).checkpoint()


def isolate_failed_files(lines: DataFrame) -> DataFrame:
    """Files with a fatal line: where it is and how many data lines they hold."""
    return (file_status(parsed_lines(lines)).filter("failed")
            .select(*FILE_ID, sample_of(F.col("file_name")).alias("sample_id"),
                    "first_fatal_line", F.col("n_data_lines").alias("n_lines")))


VARIANT_OUT = [
    "chrom", "pos", "vcf_id", "ref", "alt", "qual", "filter", "caller", "max_pop_af",
    "hotspot", "ccf", "gnomad_af_popmax", *CSQ_FIELDS, "gt", "ad_ref", "ad_alt", "dp", "vaf",
]


def decode_parsed(parsed: DataFrame, failed_files: DataFrame) -> DataFrame:
    """Good lines of files not in ``failed_files``, as variant rows with line identity."""
    failed = broadcast_if_small(failed_files.select(*FILE_ID))
    return (parsed.filter("good").join(failed, FILE_ID, "left_anti")
            .select(*LINE_ID, sample_of(F.col("file_name")).alias("sample_id"),
                    F.col("landing_dir").alias("batch_id"), *VARIANT_OUT))


def decode_vcf(lines: DataFrame) -> DataFrame:
    """All somatic VCF files to typed variant rows; malformed lines and failed files skipped.

    Nothing is deduplicated and non-PASS calls stay. Older layouts simply leave
    ccf, gnomad_af_popmax and mane_select NULL.
    """
    # Filtered only once stored: Spark moves a filter before the parsing, which then runs twice.
    parsed = stage(parsed_lines(lines).select(*LINE_ID, "good", "fatal", *VARIANT_OUT), "parsed-lines")
    return decode_parsed(parsed, parsed.filter("fatal").select(*FILE_ID).distinct())


def annotated_variants(lines: DataFrame) -> DataFrame:
    """Variant rows of all files that do not fail, each with its whole CSQ text.

    Where a line repeats the key, the last CSQ counts; without one, ``csq`` is NULL.
    """
    csq = F.get(F.reverse(F.filter("info", lambda e: e["k"] == "CSQ")), F.lit(0))["v"]
    parsed = stage(parsed_lines(lines).select(
        *LINE_ID, "good", "fatal", "chrom", "pos", "ref", "alt", "filter", "vaf", csq.alias("csq")),
        "annotated-lines")
    failed = broadcast_if_small(parsed.filter("fatal").select(*FILE_ID).distinct())
    return parsed.filter("good").join(failed, FILE_ID, "left_anti").select(
        *LINE_ID, sample_of(F.col("file_name")).alias("sample_id"),
        F.col("landing_dir").alias("batch_id"), "chrom", "pos", "ref", "alt", "filter", "vaf", "csq")


def consequence_entries(variants: DataFrame) -> DataFrame:
    """``variants`` with a row per entry of ``csq``: entry_no from 1, and the entry's fields.

    Entries are separated by commas. One without any field gives no row but keeps its number.
    """
    parts = F.split("entry", "[|]", -1)
    rest = [c for c in variants.columns if c != "csq"]
    return (variants.select(*rest, F.posexplode(F.split("csq", ",", -1)).alias("at", "entry"))
            .select(*rest, (F.col("at") + 1).alias("entry_no"),
                    *[blank(F.get(parts, F.lit(i))).alias(c) for i, c in enumerate(CSQ_FIELDS)])
            .filter(F.coalesce(*CSQ_FIELDS).isNotNull()))


def file_decode_counts(lines: DataFrame) -> DataFrame:
    """Per file: data lines, malformed lines, decoded variants, and whole-file failure."""
    st = file_status(parsed_lines(lines))
    return st.select(*FILE_ID, "n_data_lines", "n_rejected",
                     F.when(F.col("failed"), F.lit(0).cast("bigint"))
                     .otherwise(F.col("n_data_lines") - F.col("n_rejected")).alias("n_decoded"),
                     "failed")


def dead_letters(lines: DataFrame) -> DataFrame:
    """Every data line that yields no variant row, with why."""
    parsed = parsed_lines(lines)
    failed = broadcast_if_small(failed_file_ids(parsed).withColumn("in_failed", F.lit(True)))
    data = parsed.filter("is_data").join(failed, FILE_ID, "left")
    reason = (F.when(F.col("in_failed"), F.lit("failed_file"))
              .when(~F.col("good"), F.lit("malformed")))
    return (data.select(*LINE_ID, "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
