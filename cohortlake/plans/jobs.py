"""Named jobs over a folder of input tables, each ``job(spark, tables_dir) -> DataFrame``.

The folder holds Parquet tables of raw landing data and of an earlier store:

* ``manifest_rows`` — raw manifest CSV rows (landing_dir, row_no, the text cells)
* ``vcf_lines`` — raw VCF text lines (landing_dir, file_name, line_no, line)
* ``landing_files`` — the landing zone listing (landing_dir, file_name, size, arrival)
* ``curated_samples``, ``curated_variants`` — the store as an earlier load left it
* ``callable_regions`` — regions of each sample read deeply enough to call variants

Jobs that answer cohort questions first run a full ingest of every landing
directory into a new store seeded from the earlier one; that store is built
once per session and input folder and then shared.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators import associations, maf, positions
from cohortlake.operators import audit as A
from cohortlake.operators import cohort as C
from cohortlake.operators import landing as L
from cohortlake.operators import manifest as M
from cohortlake.operators import privacy as P
from cohortlake.operators import profile
from cohortlake.operators import store as S
from cohortlake.operators import vcf as V
from cohortlake.plans import ingest as I
from cohortlake.plans.gene_counts import GeneCounts
from cohortlake.plans import redeliveries, release
from cohortlake.plans.publish import publish_checked
from cohortlake.schemas import SAMPLES
from cohortlake.session import new_run_folder, stage
from cohortlake.sources import read_for_parsing, read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, f"{tables_dir.rstrip('/')}/manifest_rows.parquet")


def raw_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.raw_manifest_rows(manifest_rows(spark, tables_dir))


def vcf_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, f"{tables_dir.rstrip('/')}/vcf_lines.parquet")


def inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_inventory(table(spark, tables_dir, "landing_files"))


def landing_inputs(spark: SparkSession, tables_dir: str) -> I.LandingInputs:
    return I.from_tables(manifest_rows(spark, tables_dir), vcf_lines(spark, tables_dir),
                         table(spark, tables_dir, "landing_files"))


def seeded_store(spark: SparkSession, tables_dir: str, purpose: str) -> S.CuratedStore:
    """A new store holding the earlier curated tables exactly as stored."""
    store = S.CuratedStore(spark, new_run_folder(spark, purpose))
    return store.seed(table(spark, tables_dir, "curated_samples"),
                      table(spark, tables_dir, "curated_variants"))


INPUTS = ["manifest_rows", "vcf_lines", "landing_files", "curated_samples", "curated_variants"]


def _versions(spark: SparkSession, tables_dir: str) -> tuple:
    """Size and time of each input table, which change when the table does."""
    jvm, found = spark.sparkContext._jvm, []
    for name in INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((status.getLen(), status.getModificationTime()))
    return tuple(found)


_INGESTED: dict[tuple, tuple[S.CuratedStore, I.IngestReport]] = {}


def ingested(spark: SparkSession, tables_dir: str) -> tuple[S.CuratedStore, I.IngestReport]:
    """The store after ingesting every landing directory, built once per session and state of the folder."""
    key = (spark.sparkContext.applicationId, tables_dir, _versions(spark, tables_dir))
    if key not in _INGESTED:
        store = seeded_store(spark, tables_dir, "store")
        _INGESTED[key] = (store, I.ingest(landing_inputs(spark, tables_dir), store))
    return _INGESTED[key]


def curated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    store, _ = ingested(spark, tables_dir)
    return store.samples(), store.variants()


def gated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the files a load would take: those with a manifest row."""
    clean = M.clean_manifest(raw_manifest(spark, tables_dir))
    gated = L.files_with_manifest(inventory(spark, tables_dir), clean)
    return vcf_lines(spark, tables_dir).join(gated.select(*V.FILE_ID), V.FILE_ID, "left_semi")


def gated_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows of the files a load would take."""
    return V.decode_vcf(gated_lines(spark, tables_dir))


# --- manifest cleaning -------------------------------------------------------------

def clean_text_fields(spark, tables_dir):
    return M.clean_text_fields(raw_manifest(spark, tables_dir))


def normalize_dates(spark, tables_dir):
    return M.normalize_dates(raw_manifest(spark, tables_dir))


def normalize_purity(spark, tables_dir):
    return M.normalize_purity(raw_manifest(spark, tables_dir))


def normalize_sex(spark, tables_dir):
    return M.normalize_sex(raw_manifest(spark, tables_dir))


def normalize_platform(spark, tables_dir):
    return M.normalize_platform(raw_manifest(spark, tables_dir))


def normalize_qc_status(spark, tables_dir):
    return M.normalize_qc_status(raw_manifest(spark, tables_dir))


def score_completeness(spark, tables_dir):
    return M.score_completeness(raw_manifest(spark, tables_dir))


def dedupe_best_record(spark, tables_dir):
    return M.dedupe_best_record(raw_manifest(spark, tables_dir))


def clean_manifest(spark, tables_dir):
    return M.clean_manifest(raw_manifest(spark, tables_dir))


def duplicate_manifest_keys(spark, tables_dir):
    return M.duplicate_manifest_keys(raw_manifest(spark, tables_dir))


def unparsed_manifest_values(spark, tables_dir):
    return M.unparsed_manifest_values(raw_manifest(spark, tables_dir))


def conform_to_schema(spark, tables_dir):
    run_time = datetime.now(timezone.utc)
    return S.conform_to_schema(M.clean_manifest(raw_manifest(spark, tables_dir)), SAMPLES, run_time)


# --- VCF decoding ----------------------------------------------------------------------

def reject_malformed_rows(spark, tables_dir):
    return V.reject_malformed_rows(vcf_lines(spark, tables_dir))


def decode_site_fields(spark, tables_dir):
    return V.decode_site_fields(vcf_lines(spark, tables_dir))


def decode_info(spark, tables_dir):
    return V.decode_info(vcf_lines(spark, tables_dir))


def extract_info_annotations(spark, tables_dir):
    return V.extract_info_annotations(vcf_lines(spark, tables_dir))


def decode_consequence(spark, tables_dir):
    return V.decode_consequence(vcf_lines(spark, tables_dir))


def decode_genotype(spark, tables_dir):
    return V.decode_genotype(vcf_lines(spark, tables_dir))


def split_allele_depth(spark, tables_dir):
    return V.split_allele_depth(vcf_lines(spark, tables_dir))


def normalize_vaf(spark, tables_dir):
    return V.normalize_vaf(vcf_lines(spark, tables_dir))


def isolate_failed_files(spark, tables_dir):
    return V.isolate_failed_files(vcf_lines(spark, tables_dir))


def decode_vcf(spark, tables_dir):
    return V.decode_vcf(vcf_lines(spark, tables_dir))


def file_decode_counts(spark, tables_dir):
    return V.file_decode_counts(vcf_lines(spark, tables_dir))


def dead_letter_rows(spark, tables_dir):
    """Undecoded data lines appended to a stored dead-letter table, read back."""
    path = new_run_folder(spark, "dead-letters")
    V.dead_letters(vcf_lines(spark, tables_dir)).write.mode("append").parquet(path)
    return spark.read.schema("landing_dir string, file_name string, line_no bigint, "
                             "line string, reason string").parquet(path)


def merge_batch_layouts(spark, tables_dir):
    return S.merge_batch_layouts(table(spark, tables_dir, "curated_variants"),
                                 V.decode_vcf(vcf_lines(spark, tables_dir)))


# --- landing zone reconciliation --------------------------------------------------

def landing_inventory(spark, tables_dir):
    return inventory(spark, tables_dir)


def files_with_manifest(spark, tables_dir):
    return L.files_with_manifest(inventory(spark, tables_dir),
                                 M.clean_manifest(raw_manifest(spark, tables_dir)))


def orphan_files(spark, tables_dir):
    return L.orphan_files(inventory(spark, tables_dir),
                          M.clean_manifest(raw_manifest(spark, tables_dir)))


def samples_without_vcf(spark, tables_dir):
    return L.samples_without_vcf(inventory(spark, tables_dir),
                                 M.clean_manifest(raw_manifest(spark, tables_dir)))


def late_arrivals(spark, tables_dir):
    return L.late_arrivals(inventory(spark, tables_dir))


def batch_id_mismatches(spark, tables_dir):
    return L.batch_id_mismatches(M.clean_manifest(raw_manifest(spark, tables_dir)),
                                 inventory(spark, tables_dir))


def validate_vcf_headers(spark, tables_dir):
    return L.validate_vcf_headers(inventory(spark, tables_dir), vcf_lines(spark, tables_dir))


def quarantine_rejected_files(spark, tables_dir):
    """Files failing header checks or decoding, their lines copied to a rejected area."""
    area = new_run_folder(spark, "rejected")
    listed = L.quarantine_candidates(inventory(spark, tables_dir), vcf_lines(spark, tables_dir))
    listed = listed.checkpoint()
    L.copy_to_rejected_area(listed, vcf_lines(spark, tables_dir), area)
    return listed


def duplicate_variant_keys(spark, tables_dir):
    return A.duplicate_variant_keys(gated_decoded(spark, tables_dir))


def ignored_corrections(spark, tables_dir):
    return A.ignored_corrections(gated_decoded(spark, tables_dir),
                                 table(spark, tables_dir, "curated_variants"))


# --- loads and ingest runs --------------------------------------------------------

def load_samples(spark, tables_dir):
    """The samples table after loading every directory's clean manifest into the earlier one."""
    store = S.CuratedStore(spark, new_run_folder(spark, "load-samples")).seed(
        samples=table(spark, tables_dir, "curated_samples"))
    S.load_samples(store, M.clean_manifest(raw_manifest(spark, tables_dir)),
                   datetime.now(timezone.utc))
    return store.samples()


def load_variants(spark, tables_dir):
    """The variants table after loading the gated decoded rows into the earlier one."""
    store = S.CuratedStore(spark, new_run_folder(spark, "load-variants")).seed(
        variants=table(spark, tables_dir, "curated_variants"))
    batches = sorted(r[0] for r in table(spark, tables_dir, "landing_files")
                     .select("landing_dir").distinct().collect())
    S.load_variants(store, gated_decoded(spark, tables_dir), batches, datetime.now(timezone.utc))
    return store.variants()


def ingest_summary(spark, tables_dir):
    return ingested(spark, tables_dir)[1].summary


def ingestion_log(spark, tables_dir):
    """Two ingest runs of the same inputs, each appending its summary to a stored log."""
    store = seeded_store(spark, tables_dir, "log-store")
    log_path = new_run_folder(spark, "ingestion-log")
    log = None
    for _ in range(2):
        report = I.ingest(landing_inputs(spark, tables_dir), store)
        log = I.append_ingestion_log(report, log_path)
    return log


def publish_checked_batches(spark, tables_dir):
    """Which landing directories pass the checks and are added to the published store."""
    inputs = landing_inputs(spark, tables_dir)
    return publish_checked(seeded_store(spark, tables_dir, "published"),
                           M.clean_manifest(inputs.manifests), gated_decoded(spark, tables_dir),
                           inputs.directories, datetime.now(timezone.utc))


def apply_redeliveries(spark, tables_dir):
    """What the files held now change in the earlier variants, written as a new version of the store."""
    clean = M.clean_manifest(raw_manifest(spark, tables_dir))
    files = L.files_with_manifest(inventory(spark, tables_dir), clean).select(*V.FILE_ID)
    parsed = stage(V.for_loading(V.parsed_lines(vcf_lines(spark, tables_dir))), "parsed-lines")
    failed = V.file_status(parsed).filter("failed").select(
        *V.FILE_ID, V.sample_of(F.col("file_name")).alias("sample_id")).checkpoint()
    decoded = V.decode_parsed(parsed.join(files, V.FILE_ID, "left_semi"), failed)
    batches = sorted(r[0] for r in table(spark, tables_dir, "landing_files")
                     .select("landing_dir").distinct().collect())
    return redeliveries.apply_redeliveries(
        table(spark, tables_dir, "curated_samples"), table(spark, tables_dir, "curated_variants"),
        decoded, failed, batches, S.CuratedStore(spark, new_run_folder(spark, "redelivered")),
        datetime.now(timezone.utc))


# --- cohort queries on the curated tables -------------------------------------------

def variants_with_samples(spark, tables_dir):
    return C.variants_with_samples(*curated(spark, tables_dir))


def variants_with_samples_any_batch(spark, tables_dir):
    return C.variants_with_samples_any_batch(*curated(spark, tables_dir))


def gene_carriers(spark, tables_dir, gene: str = "KRAS"):
    return C.gene_carriers(*curated(spark, tables_dir), gene=gene)


def gene_summary(spark, tables_dir):
    return C.gene_summary(curated(spark, tables_dir)[1])


def gene_summary_approx(spark, tables_dir):
    return C.gene_summary_approx(curated(spark, tables_dir)[1])


def high_impact_variants(spark, tables_dir):
    return C.high_impact_variants(*curated(spark, tables_dir))


def top_genes(spark, tables_dir, k: int = 10):
    return C.top_genes(curated(spark, tables_dir)[1], k)


def patients_with_gene_by_tissue(spark, tables_dir, gene: str = "TP53"):
    return C.patients_with_gene_by_tissue(*curated(spark, tables_dir), gene=gene)


def gene_by_tissue_counts(spark, tables_dir):
    return C.gene_by_tissue_counts(*curated(spark, tables_dir))


def recurrent_variants(spark, tables_dir):
    return C.recurrent_variants(curated(spark, tables_dir)[1])


def hotspot_recurrence(spark, tables_dir):
    return C.hotspot_recurrence(*curated(spark, tables_dir))


def vaf_distribution_by_gene(spark, tables_dir):
    return C.vaf_distribution_by_gene(curated(spark, tables_dir)[1])


def resequencing_concordance(spark, tables_dir):
    return C.resequencing_concordance(curated(spark, tables_dir)[1])


def sample_mutation_burden(spark, tables_dir):
    return C.sample_mutation_burden(*curated(spark, tables_dir),
                                    table(spark, tables_dir, "callable_regions"))


def variant_consequences(spark, tables_dir):
    return S.variant_consequences(table(spark, tables_dir, "curated_variants"),
                                  V.annotated_variants(gated_lines(spark, tables_dir)))


def consequence_gene_summary(spark, tables_dir):
    return C.consequence_gene_summary(variant_consequences(spark, tables_dir))


def normalized_variants(spark, tables_dir):
    return positions.normalized_variants(curated(spark, tables_dir)[1])


def mutation_clusters(spark, tables_dir, max_gap: int = 1000):
    return positions.mutation_clusters(curated(spark, tables_dir)[1], max_gap)


def nearest_recurrent_site(spark, tables_dir):
    return positions.nearest_recurrent_site(curated(spark, tables_dir)[1])


def hotspot_callability(spark, tables_dir):
    return positions.hotspot_callability(*curated(spark, tables_dir),
                                         table(spark, tables_dir, "callable_regions"))


def cohort_callable_depth(spark, tables_dir):
    return positions.cohort_callable_depth(table(spark, tables_dir, "callable_regions"))


def co_mutated_genes(spark, tables_dir):
    return associations.co_mutated_genes(curated(spark, tables_dir)[1])


def sample_matches(spark, tables_dir, min_similarity: float = 0.1):
    return associations.sample_matches(*curated(spark, tables_dir), min_similarity=min_similarity)


def cohort_rollup(spark, tables_dir):
    return C.cohort_rollup(*curated(spark, tables_dir))


def incremental_gene_summary(spark, tables_dir):
    """The gene summary as it stood after each batch, added one by one in order of name."""
    variants = curated(spark, tables_dir)[1]
    counts = GeneCounts(spark, new_run_folder(spark, "gene-counts"))
    for row in sorted(variants.select("batch_id").distinct().collect()):
        counts.add(row.batch_id, variants)
    return counts.history()


def variants_per_sample(spark, tables_dir):
    return C.variants_per_sample(*curated(spark, tables_dir))


def resequenced_samples(spark, tables_dir):
    return C.resequenced_samples(curated(spark, tables_dir)[0])


def sex_discordance(spark, tables_dir):
    return C.sex_discordance(curated(spark, tables_dir)[0])


def reidentification_risk(spark, tables_dir):
    return P.reidentification_risk(curated(spark, tables_dir)[0])


def scrub_notes(spark, tables_dir):
    return P.scrub_notes(curated(spark, tables_dir)[0])


def researcher_view(spark, tables_dir):
    return C.researcher_view(curated(spark, tables_dir)[0])


DATE_SHIFT_SECRET_CONF = "spark.cohortlake.dateShiftSecret"


def shift_collection_dates(spark, tables_dir, secret: str | None = None):
    """Per-patient date shifts keyed by ``secret`` or ``spark.cohortlake.dateShiftSecret``.

    Whoever knows the secret can undo the shifts, so there is no default.
    """
    return C.shift_collection_dates(curated(spark, tables_dir)[0], _date_shift_secret(spark, secret))


def _date_shift_secret(spark, secret):
    secret = secret or spark.conf.get(DATE_SHIFT_SECRET_CONF, None)
    if not secret:
        raise ValueError(f"set {DATE_SHIFT_SECRET_CONF} to a secret of your own")
    return secret


def research_release(spark, tables_dir, secret: str | None = None, k: int = 5):
    """The samples of a release in which at least ``k`` patients share what is known of each.

    Dates are shifted as in ``shift_collection_dates``.
    """
    return release.research_release(*curated(spark, tables_dir), new_run_folder(spark, "research-release"),
                                    _date_shift_secret(spark, secret), datetime.now(timezone.utc), k)


def export_maf(spark, tables_dir):
    """The passing variants in Mutation Annotation Format, also written as tab-separated text."""
    rows = maf.mutation_annotations(curated(spark, tables_dir)[1])
    maf.write_maf(rows, new_run_folder(spark, "maf"))
    return rows


def profile_curated_tables(spark, tables_dir):
    samples, variants = curated(spark, tables_dir)
    return profile.profile_tables({"samples": samples, "variants": variants})


def batch_row_counts(spark, tables_dir):
    return A.batch_row_counts(*curated(spark, tables_dir))


def fraction_range_check(spark, tables_dir):
    return A.fraction_range_check(*curated(spark, tables_dir))


def batch_field_coverage(spark, tables_dir):
    return A.batch_field_coverage(*curated(spark, tables_dir))


def quality_gate(spark, tables_dir):
    """The gate's checks on the curated tables; ``A.enforce_quality_gate`` raises on failure."""
    return A.quality_checks(*curated(spark, tables_dir))


def write_partitioned_variants(spark, tables_dir):
    return S.write_partitioned_variants(curated(spark, tables_dir)[1],
                                        new_run_folder(spark, "variants-by-batch-chrom"))
