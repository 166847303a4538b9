"""Variants in Mutation Annotation Format (MAF), the table that cancer analysis tools read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.positions import PASS, normalized_variants

# Sequence Ontology terms and the format's classes, gravest first. '*' stands for Ins or Del.
CLASSIFICATIONS = {
    "splice_acceptor_variant": "Splice_Site",
    "splice_donor_variant": "Splice_Site",
    "transcript_ablation": "Splice_Site",
    "stop_gained": "Nonsense_Mutation",
    "frameshift_variant": "Frame_Shift_*",
    "stop_lost": "Nonstop_Mutation",
    "start_lost": "Translation_Start_Site",
    "inframe_insertion": "In_Frame_Ins",
    "inframe_deletion": "In_Frame_Del",
    "protein_altering_variant": "In_Frame_*",
    "missense_variant": "Missense_Mutation",
    "splice_region_variant": "Splice_Region",
    "stop_retained_variant": "Silent",
    "synonymous_variant": "Silent",
    "5_prime_UTR_variant": "5'UTR",
    "3_prime_UTR_variant": "3'UTR",
    "non_coding_transcript_exon_variant": "RNA",
    "intron_variant": "Intron",
    "upstream_gene_variant": "5'Flank",
    "downstream_gene_variant": "3'Flank",
    "intergenic_variant": "IGR",
}
# The class of variants without a consequence, or with one not listed.
OTHER = "Targeted_Region"


def mutation_annotations(variants: DataFrame) -> DataFrame:
    """The passing variants as MAF rows, one per alternate allele that differs from the reference.

    Alleles are trimmed of all bases they share with the reference; '-' stands for none. An
    insertion lies between Start_Position and End_Position. Alleles that are not spelt out in
    bases are left out. Of several consequences the gravest counts. A frameshift is called an
    insertion if bases are added, and a deletion otherwise.
    """
    kept = ["gene", "consequence", "dp", "ad_ref", "ad_alt"]
    rows = normalized_variants(variants.filter(F.col("filter") == PASS), kept).filter(
        r"norm_ref != norm_alt AND norm_ref RLIKE '^[ACGTN]+$' AND norm_alt RLIKE '^[ACGTN]+$'")
    shared = (F.substring("norm_ref", 1, 1) == F.substring("norm_alt", 1, 1)).cast("int")
    rows = rows.withColumn("shared", shared).withColumns({
        "a": F.expr("substring(norm_ref, shared + 1)"), "b": F.expr("substring(norm_alt, shared + 1)")})
    old, new = F.length("a"), F.length("b")
    first = F.col("norm_pos") + F.when(old > 0, F.col("shared")).otherwise(0)
    kind = (F.when(new > old, "INS").when(new < old, "DEL").when(old == 1, "SNP")
            .when(old == 2, "DNP").when(old == 3, "TNP").otherwise("ONP"))
    terms, added = F.split("consequence", "[&,]"), F.when(new > old, "Ins").otherwise("Del")
    classes = [F.when(F.array_contains(terms, term),
                      F.concat(F.lit(name[:-1]), added) if name.endswith("*") else F.lit(name))
               for term, name in CLASSIFICATIONS.items()]

    def bases(c: str):
        return F.when(F.col(c) == "", "-").otherwise(F.col(c))

    return rows.select(
        F.coalesce("gene", F.lit("Unknown")).alias("Hugo_Symbol"),
        F.concat(F.lit("chr"), F.regexp_replace("chrom", "^chr", "")).alias("Chromosome"),
        first.alias("Start_Position"),
        (first + F.when(old > 0, old - 1).otherwise(1)).alias("End_Position"),
        F.coalesce(*classes, F.lit(OTHER)).alias("Variant_Classification"),
        kind.alias("Variant_Type"),
        bases("a").alias("Reference_Allele"),
        bases("b").alias("Tumor_Seq_Allele2"),
        F.concat("sample_id", F.lit("."), "batch_id").alias("Tumor_Sample_Barcode"),
        F.col("dp").alias("t_depth"), F.col("ad_ref").alias("t_ref_count"),
        F.col("ad_alt").alias("t_alt_count"))


def write_maf(rows: DataFrame, path: str) -> None:
    """Tab-separated text files under ``path``, each with a header line; NULL is written as nothing."""
    rows.write.csv(path, sep="\t", header=True, emptyValue="", ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False)
