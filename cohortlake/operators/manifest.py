"""Sample manifest cleaning: per-field normalisers, completeness, best row per key.

Every function takes raw manifest rows (see ``schemas.RAW_MANIFEST``: landing_dir,
row_no and the 14 manifest fields as strings, '' for a missing cell) and returns
a DataFrame. Each landing directory's manifest is cleaned on its own, so keys are
always qualified by landing_dir.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions import blank, fraction, strip, to_double, with_parsed_date
from cohortlake.schemas import MANIFEST_FIELDS

ROW_ID = ["landing_dir", "row_no"]
KEY = ["landing_dir", "sample_id", "batch_id"]

# Canonical instrument names by lookup key (lower case, spaces and hyphens removed).
PLATFORM_NAMES = {
    "novaseq6000": "NovaSeq 6000",
    "novaseqx": "NovaSeq X",
}

TEXT_FIELDS = ["patient_id", "diagnosis", "disease_group", "notes", "library_prep"]


def raw_manifest_rows(rows: DataFrame) -> DataFrame:
    """Manifest rows as stored in a table, NULL cells read as ''; extra columns dropped."""
    cols = set(rows.columns)
    return rows.select(
        "landing_dir", F.col("row_no").cast("bigint").alias("row_no"),
        *[(F.coalesce(F.col(c), F.lit("")) if c in cols else F.lit("")).alias(c)
          for c in MANIFEST_FIELDS],
    )


# --- per-field normalisers (Column -> Column) --------------------------------

def clean_key(c: Column) -> Column:
    """Key fields are stripped; blank stays '' and never NULL."""
    return F.coalesce(strip(c), F.lit(""))


def clean_text(c: Column) -> Column:
    """Optional text: stripped, '' becomes NULL."""
    return blank(strip(c))


def clean_tissue(c: Column) -> Column:
    return blank(F.lower(strip(c)))


def purity_value(raw: Column) -> Column:
    """Tumour purity as a fraction in double precision.

    A trailing '%' always divides by 100; a bare number is divided only when it
    is above 1, so 0.8 stays 0.8 and 150 becomes 1.5. Nothing is clamped.
    """
    s = strip(raw)
    pct_body = s.substr(F.lit(1), F.length(s) - 1)
    return (F.when(s == "", F.lit(None).cast("double"))
            .when(s.endswith("%"), to_double(pct_body) / 100.0)
            .otherwise(fraction(to_double(s))))


def was_percent(raw: Column) -> Column:
    return F.coalesce(F.instr(raw, "%") > 0, F.lit(False))


def clean_sex(c: Column) -> Column:
    v = F.lower(strip(c))
    return (F.when(v.isin("f", "female"), F.lit("F"))
            .when(v.isin("m", "male"), F.lit("M")))


def clean_platform(c: Column) -> Column:
    s = F.coalesce(strip(c), F.lit(""))
    key = F.translate(F.lower(s), " -", "")
    canon = F.create_map(*[F.lit(x) for kv in PLATFORM_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(canon, key), s)


def clean_qc_status(c: Column) -> Column:
    return blank(F.upper(strip(c)))


def cleaned_columns() -> dict[str, Column]:
    """The 14 cleaned sample values, by column name, from raw manifest columns.

    The date is read from ``__parsed_date``, which ``_with_dates`` adds first.
    """
    return {
        "sample_id": clean_key(F.col("sample_id")),
        "batch_id": clean_key(F.col("batch_id")),
        "patient_id": clean_text(F.col("patient_id")),
        "collection_date": F.col("__parsed_date"),
        "tissue": clean_tissue(F.col("tissue")),
        "diagnosis": clean_text(F.col("diagnosis")),
        "disease_group": clean_text(F.col("disease_group")),
        "tumor_purity": purity_value(F.col("tumor_purity")).cast("float"),
        "sex_reported": clean_sex(F.col("sex_reported")),
        "sex_inferred": clean_sex(F.col("sex_inferred")),
        "sequencing_platform": clean_platform(F.col("sequencing_platform")),
        "qc_status": clean_qc_status(F.col("qc_status")),
        "notes": clean_text(F.col("notes")),
        "library_prep": clean_text(F.col("library_prep")),
    }


def _with_dates(raw: DataFrame) -> DataFrame:
    return with_parsed_date(raw, "collection_date", "__parsed_date")


# --- table-level jobs ----------------------------------------------------------

def clean_text_fields(raw: DataFrame) -> DataFrame:
    """Keys stripped ('' kept), text fields stripped with '' as NULL, tissue lower case."""
    c = cleaned_columns()
    names = ["sample_id", "batch_id", "patient_id", "tissue", "diagnosis",
             "disease_group", "notes", "library_prep"]
    return raw.select(*ROW_ID, *[c[n].alias(n) for n in names])


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Collection dates from free text; the raw cell is kept beside the date."""
    return _with_dates(raw).select(*ROW_ID, F.col("collection_date").alias("raw_date"),
                                   F.col("__parsed_date").alias("collection_date"))


def normalize_purity(raw: DataFrame) -> DataFrame:
    """Tumour purity as a float fraction, with whether the raw text used '%'."""
    return raw.select(*ROW_ID, F.col("tumor_purity").alias("raw_purity"),
                      purity_value(F.col("tumor_purity")).cast("float").alias("tumor_purity"),
                      was_percent(F.col("tumor_purity")).alias("was_percent"))


def normalize_sex(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, clean_sex(F.col("sex_reported")).alias("sex_reported"),
                      clean_sex(F.col("sex_inferred")).alias("sex_inferred"))


def normalize_platform(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, clean_platform(F.col("sequencing_platform"))
                      .alias("sequencing_platform"))


def normalize_qc_status(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_ID, clean_qc_status(F.col("qc_status")).alias("qc_status"))


def completeness(cols: list[Column], text: list[bool]) -> Column:
    """How many values are neither NULL nor ''; zero counts as present."""
    present = [F.when(c.isNotNull() & (c != "") if t else c.isNotNull(), 1).otherwise(0)
               for c, t in zip(cols, text)]
    total = present[0]
    for p in present[1:]:
        total = total + p
    return total.cast("int")


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Every raw row cleaned, with its completeness score and percent flag."""
    staged = _with_dates(raw).select(
        *ROW_ID, was_percent(F.col("tumor_purity")).alias("was_percent"),
        *[e.alias(n) for n, e in cleaned_columns().items()])
    typed = {"collection_date", "tumor_purity"}
    return staged.withColumn("completeness", completeness(
        [F.col(n) for n in MANIFEST_FIELDS], [n not in typed for n in MANIFEST_FIELDS]))


def score_completeness(raw: DataFrame) -> DataFrame:
    return cleaned_rows(raw).select(*ROW_ID, "completeness")


def _best_per_key(cleaned: DataFrame) -> DataFrame:
    """One row per (landing_dir, sample_id, batch_id), chosen by an aggregate.

    The order (most complete, then no '%' in the raw purity, then earliest row)
    is encoded as a struct and reduced with ``min``. That is
    aggregated before and after the shuffle, so a key holding a large share of
    the rows (all blank-id rows of a batch, say) never lands whole in one task.
    """
    rest = [c for c in MANIFEST_FIELDS if c not in ("sample_id", "batch_id")]
    rank = F.struct((-F.col("completeness")).alias("neg_completeness"),
                    F.col("was_percent"), F.col("row_no"),
                    *[F.col(c) for c in rest])
    return (cleaned.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(rank).alias("best"))
            .select(*KEY, "n_rows", "best.row_no", *[F.col("best." + c).alias(c) for c in rest]))


def dedupe_best_record(raw: DataFrame) -> DataFrame:
    """The kept row of each key, and how many rows the key had."""
    return _best_per_key(cleaned_rows(raw)).select(
        "landing_dir", "sample_id", "batch_id", "row_no", "n_rows")


def clean_manifest(raw: DataFrame) -> DataFrame:
    """Clean sample rows, one per (landing_dir, sample_id, batch_id)."""
    return _best_per_key(cleaned_rows(raw)).select("landing_dir", *MANIFEST_FIELDS)


def duplicate_manifest_keys(raw: DataFrame) -> DataFrame:
    """Stripped (sample_id, batch_id) keys on more than one row of a manifest."""
    keyed = raw.select("landing_dir", clean_key(F.col("sample_id")).alias("sample_id"),
                       clean_key(F.col("batch_id")).alias("batch_id"))
    return (keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def unparsed_manifest_values(raw: DataFrame) -> DataFrame:
    """Filled-in date, purity and sex cells that cleaned to NULL, losing rows included."""
    checks = [
        ("collection_date", F.col("__parsed_date")),
        ("tumor_purity", purity_value(F.col("tumor_purity"))),
        ("sex_reported", clean_sex(F.col("sex_reported"))),
        ("sex_inferred", clean_sex(F.col("sex_inferred"))),
    ]
    items = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value"),
                 ((strip(F.col(name)) != "") & value.isNull()).alias("unparsed"))
        for name, value in checks
    ])
    return (_with_dates(raw).select(*ROW_ID, F.inline(items))
            .filter("unparsed").drop("unparsed"))
