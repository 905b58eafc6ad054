"""Every query with reference SQL equals it, on the small and the odd tables."""

import datetime
import decimal

import pytest

from linesmith import oracles
from linesmith.plans import enrichment, generate, orders, requests, streams, topics
from tests.conftest import data_dir, duck_for

JOBS = {
    "parse_requests": requests.parse_requests,
    "split_request_fields": requests.split_request_fields,
    "quarantine_malformed_requests": requests.quarantine_malformed_requests,
    "distinct_requests": requests.distinct_requests,
    "requests_per_name": requests.requests_per_name,
    "top_requesters": requests.top_requesters,
    "hot_requesters": requests.hot_requesters,
    "query_word_counts": requests.query_word_counts,
    "top_query_words": requests.top_query_words,
    "unknown_query_words": requests.unknown_query_words,
    "name_vocab_usage": requests.name_vocab_usage,
    "delivery_validation_report": requests.delivery_validation_report,
    "daily_request_volume": requests.daily_request_volume,
    "incremental_new_requests": requests.incremental_new_requests,
    "resent_delivery_files": requests.resent_delivery_files,
    "dedup_enrich_file": enrichment.dedup_enrich_file,
    "enrich_distinct_queries": enrichment.enrich_distinct_queries,
    "lookup_results": enrichment.lookup_results,
    "enrichment_failure_report": enrichment.enrichment_failure_report,
    "lookup_cache_upsert": enrichment.lookup_cache_upsert,
    "order_keys": orders.order_keys,
    "cogroup_baseline_candidate": orders.cogroup_baseline_candidate,
    "incremental_dedup": orders.incremental_dedup,
    "recover_dropped_orders": orders.recover_dropped_orders,
    "incremental_dedup_series": orders.incremental_dedup_series,
    "stream_incremental_dedup": streams.stream_incremental_dedup,
    "baseline_merge": orders.baseline_merge,
    "incremental_dedup_counts": orders.incremental_dedup_counts,
    "basket_delivery_report": orders.basket_delivery_report,
    "order_timestamp_issues": orders.order_timestamp_issues,
    "new_orders_per_product": orders.new_orders_per_product,
    "topic_partition_summary": topics.topic_partition_summary,
    "topic_late_records": topics.topic_late_records,
    "topic_resent_records": topics.topic_resent_records,
    "generate_requests": generate.generate_requests,
    "hot_products": orders.hot_products,
    "order_delivery_lag": orders.order_delivery_lag,
    "enrichment_retry_candidates": enrichment.enrichment_retry_candidates,
    "late_delivery_impact": requests.late_delivery_impact,
    "dedup_file_to_topic": enrichment.dedup_file_to_topic,
    "file_topic_file_enrich": enrichment.file_topic_file_enrich,
    "parse_basket_lines": orders.parse_basket_lines,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, repr(x)) for x in r))


def test_every_reference_query_has_a_job():
    assert set(oracles.ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_job_equals_reference_sql(spark, folder, name):
    d = data_dir(folder)
    got = _rows(JOBS[name](spark, d).collect())
    expected = _rows(duck_for(d).execute(oracles.ORACLE_SQL[name]).fetchall())
    assert got == expected
