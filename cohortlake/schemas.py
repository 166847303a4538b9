"""Table layouts and keys of the curated store and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a sample manifest, in the order the curated samples table keeps them.
MANIFEST_FIELDS = [
    "sample_id", "batch_id", "patient_id", "collection_date", "tissue",
    "diagnosis", "disease_group", "tumor_purity", "sex_reported", "sex_inferred",
    "sequencing_platform", "qc_status", "notes", "library_prep",
]

# The same columns in the order a manifest file lists them.
MANIFEST_CSV_FIELDS = [
    "sample_id", "patient_id", "batch_id", "collection_date", "tissue", "diagnosis",
    "disease_group", "tumor_purity", "sex_reported", "sex_inferred", "sequencing_platform",
    "qc_status", "notes", "library_prep",
]

SAMPLE_KEY = ["sample_id", "batch_id"]
VARIANT_KEY = ["sample_id", "batch_id", "chrom", "pos", "ref", "alt"]
FILE_KEY = ["landing_dir", "file_name"]

SAMPLES = T.StructType([
    T.StructField("sample_id", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("patient_id", T.StringType()),
    T.StructField("collection_date", T.DateType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("diagnosis", T.StringType()),
    T.StructField("disease_group", T.StringType()),
    T.StructField("tumor_purity", T.FloatType()),
    T.StructField("sex_reported", T.StringType()),
    T.StructField("sex_inferred", T.StringType()),
    T.StructField("sequencing_platform", T.StringType()),
    T.StructField("qc_status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("library_prep", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

VARIANTS = T.StructType([
    T.StructField("sample_id", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("chrom", T.StringType(), False),
    T.StructField("pos", T.LongType(), False),
    T.StructField("vcf_id", T.StringType()),
    T.StructField("ref", T.StringType(), False),
    T.StructField("alt", T.StringType(), False),
    T.StructField("qual", T.FloatType()),
    T.StructField("filter", T.StringType()),
    T.StructField("caller", T.StringType()),
    T.StructField("max_pop_af", T.FloatType()),
    T.StructField("hotspot", T.BooleanType()),
    T.StructField("ccf", T.FloatType()),
    T.StructField("gnomad_af_popmax", T.FloatType()),
    T.StructField("gene", T.StringType()),
    T.StructField("consequence", T.StringType()),
    T.StructField("impact", T.StringType()),
    T.StructField("hgvsc", T.StringType()),
    T.StructField("hgvsp", T.StringType()),
    T.StructField("exon", T.StringType()),
    T.StructField("mane_select", T.StringType()),
    T.StructField("gt", T.StringType()),
    T.StructField("ad_ref", T.IntegerType()),
    T.StructField("ad_alt", T.IntegerType()),
    T.StructField("dp", T.IntegerType()),
    T.StructField("vaf", T.FloatType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SAMPLE_COLUMNS = [f.name for f in SAMPLES.fields]
VARIANT_COLUMNS = [f.name for f in VARIANTS.fields]
# Variant columns a decoder produces; ingested_at is stamped at load time.
VARIANT_VALUE_COLUMNS = VARIANT_COLUMNS[:-1]

# Raw manifest rows as every reader hands them to the cleaners: all strings,
# a missing cell is ''. row_no orders the rows of one landing directory's file.
RAW_MANIFEST = T.StructType(
    [T.StructField("landing_dir", T.StringType(), False),
     T.StructField("row_no", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), False) for c in MANIFEST_FIELDS]
)

# Raw VCF text lines: the line without its '\n' (a CR of CRLF files stays).
VCF_LINES = T.StructType([
    T.StructField("landing_dir", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# A listing of the landing zone, one row per file.
LANDING_FILES = T.StructType([
    T.StructField("landing_dir", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

VCF_SUFFIX = ".somatic.vcf"
MANIFEST_FILE_NAME = "sample_manifest.csv"
