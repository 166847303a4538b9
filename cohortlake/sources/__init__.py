"""Readers of a landing zone on a file system: manifests, VCF text, file listing.

A landing zone is a root folder holding one folder per delivery batch, each
with ``sample_manifest.csv`` and one ``<sample>[.<tag>].somatic.vcf`` per file.
"""
from cohortlake.sources.tables import read_for_parsing, read_table

__all__ = [ "read_for_parsing",
           "read_table"]
