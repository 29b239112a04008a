"""Every job with reference SQL returns the same rows as DuckDB over the same input tables."""

import os

import pytest

from tests.compare import compare
from tidelake.plans import consumers, contacts, directory, ingestion, lake, matches, metrics, objects, people, pods, publishing, services, streams, topics

CASES = [
    (consumers.consumer_group_lag, consumers.CONSUMER_GROUP_LAG_SQL),
    (matches.group_standings, matches.GROUP_STANDINGS_SQL),
    (directory.contact_directory, directory.CONTACT_DIRECTORY_SQL),
    (contacts.top_email_domains, contacts.TOP_EMAIL_DOMAINS_SQL),
    (contacts.hot_user_report, contacts.HOT_USER_REPORT_SQL),
    (contacts.contacts_validation, contacts.CONTACTS_VALIDATION_SQL),
    (contacts.audit_action_counts, contacts.AUDIT_ACTION_COUNTS_SQL),
    (contacts.contact_events_per_day, contacts.CONTACT_EVENTS_PER_DAY_SQL),
    (contacts.corrupt_payload_quarantine, contacts.CORRUPT_PAYLOAD_QUARANTINE_SQL),
    (contacts.duplicate_payloads, contacts.DUPLICATE_PAYLOADS_SQL),
    (contacts.topic_backfill_to_table, contacts.TOPIC_BACKFILL_TO_TABLE_SQL),
    (topics.partition_offset_summary, topics.PARTITION_OFFSET_SUMMARY_SQL),
    (topics.late_messages, topics.LATE_MESSAGES_SQL),
    (people.customer_addresses, people.CUSTOMER_ADDRESSES_SQL),
    (people.people_load_duplicates, people.PEOPLE_LOAD_DUPLICATES_SQL),
    (people.append_and_report, people.APPEND_AND_REPORT_SQL),
    (objects.bucket_inventory, objects.BUCKET_INVENTORY_SQL),
    (objects.duplicate_objects, objects.DUPLICATE_OBJECTS_SQL),
    (objects.list_objects, objects.LIST_OBJECTS_SQL),
    (objects.land_files, objects.LAND_FILES_SQL),
    (objects.json_objects_to_contacts, objects.JSON_OBJECTS_TO_CONTACTS_SQL),
    (services.service_endpoints, services.SERVICE_ENDPOINTS_SQL),
    (services.service_report, services.SERVICE_REPORT_SQL),
    (services.services_missing_ingress, services.SERVICES_MISSING_INGRESS_SQL),
    (pods.pod_restart_loops, pods.POD_RESTART_LOOPS_SQL),
    (pods.expired_pods, pods.EXPIRED_PODS_SQL),
    (pods.latest_running_driver, pods.LATEST_RUNNING_DRIVER_SQL),
    (pods.namespace_all_running, pods.NAMESPACE_ALL_RUNNING_SQL),
    (pods.pod_phase_counts, pods.POD_PHASE_COUNTS_SQL),
    (pods.pod_lifecycle, pods.POD_LIFECYCLE_SQL),
    (lake.table_versions, lake.TABLE_VERSIONS_SQL),
    (lake.lake_storage_summary, lake.LAKE_STORAGE_SUMMARY_SQL),
    (lake.vacuum_lake, lake.VACUUM_LAKE_SQL),
    (lake.small_file_report, lake.SMALL_FILE_REPORT_SQL),
    (lake.restorable_versions, lake.RESTORABLE_VERSIONS_SQL),
    (ingestion.rental_customers_to_raw, ingestion.JDBC_TO_RAW_SQL),
    (ingestion.rental_customers_flow, ingestion.EXTRACT_TRANSFORM_LOAD_SQL),
    (publishing.table_to_index, publishing.TABLE_TO_INDEX_SQL),
    (publishing.publish_and_ingest_contacts, publishing.PUBLISH_AND_INGEST_CONTACTS_SQL),
    (metrics.memory_total_per_tick, metrics.MEMORY_TOTAL_PER_TICK_SQL),
    (metrics.memory_total_by_namespace, metrics.MEMORY_TOTAL_BY_NAMESPACE_SQL),
    (metrics.memory_alert_states, metrics.MEMORY_ALERT_STATES_SQL),
    (metrics.memory_alert_episodes, metrics.MEMORY_ALERT_EPISODES_SQL),
    (metrics.pod_memory_alerts, metrics.POD_MEMORY_ALERTS_SQL),
    (metrics.metric_rollup_1m, metrics.METRIC_ROLLUP_1M_SQL),
    (metrics.cpu_usage_rate, metrics.CPU_USAGE_RATE_SQL),
    (metrics.top_memory_pods, metrics.TOP_MEMORY_PODS_SQL),
    (metrics.scrape_health, metrics.SCRAPE_HEALTH_SQL),
    (streams.topic_to_table, streams.TOPIC_TO_TABLE_SQL),
    (streams.consume_topic_group, streams.CONSUME_TOPIC_GROUP_SQL),
    (streams.topic_message_rate, streams.TOPIC_MESSAGE_RATE_SQL),
    (streams.contacts_dedup_stream, streams.CONTACTS_DEDUP_STREAM_SQL),
    (streams.contact_current_state, streams.CONTACT_CURRENT_STATE_SQL),
    (streams.memory_alert_stream, metrics.MEMORY_ALERT_STATES_SQL),
    (metrics.series_staleness, metrics.SERIES_STALENESS_SQL),
    (topics.late_contacts_by_partition, topics.LATE_CONTACTS_BY_PARTITION_SQL),
    (people.load_size_drift, people.LOAD_SIZE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    problems = compare(job(spark, tables), tables, sql)
    assert not problems, "\n".join(problems)
