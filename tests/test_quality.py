"""Quality and ingestion jobs against expected-result SQL run by DuckDB."""

from __future__ import annotations

import pytest

from rawlayer.plans import ingest, quality
from tests.oracle import assert_same

QUALITY = ["quarantine_county_json_lines", "check_neighborhood_headers", "ignored_rewrites_report",
           "dictionary_coverage", "county_json_unknown_keys", "late_county_files", "duplicate_row_report",
           "validate_metric_catalog", "validate_fields_per_level"]
INGEST = ["split_zip_by_key", "chunk_zip_file", "load_zip_chunks", "reload_zip_chunk", "convert_state_to_xml",
          "ingest_state_xml_lines", "parse_state_xml_lines", "convert_city_to_jsonl"]


@pytest.mark.parametrize("name", QUALITY)
def test_quality_matches_sql(spark, small_dir, name):
    assert_same(getattr(quality, name)(spark, small_dir), getattr(quality, name.upper() + "_SQL"), small_dir)


@pytest.mark.parametrize("name", QUALITY)
def test_quality_on_odd_tables(spark, data_root, name):
    odd = data_root + "/odd"
    assert_same(getattr(quality, name)(spark, odd), getattr(quality, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", INGEST)
def test_ingest_matches_sql(spark, small_dir, name):
    assert_same(getattr(ingest, name)(spark, small_dir), getattr(ingest, name.upper() + "_SQL"), small_dir)
