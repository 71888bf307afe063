"""DuckDB queries equivalent to the log jobs."""

from __future__ import annotations

from watchtally.plans.sql_parts import parse_json_map

_PATTERN = (
    r"(\d{4}-\d\d-\d\dT[0-9:.]+(?:Z|[+-]\d\d:\d\d)?) caller=(\S+) level=([a-zA-Z]+) name=(\S+) index=([+-]?\d+) "
    r'component="(.*?)" file=(\S+) group=(\S+) msg="(.*)"'
)
_FIELDS = "timestamp caller level name index component file group message".split()
_HAS_FIELDS = f"coalesce(regexp_matches(message, '{_PATTERN}'), false)"
_CONTAINER_ID = r"nullif(regexp_extract(file_path, '(?s)^/var/log/containers/.*-([0-9a-f]{64})\.log$', 1), '')"
_CONTAINERS = f"""(
    SELECT container_id, namespace, pod_name, pod_ip, node AS pod_node, image, {parse_json_map("labels")}['app'] AS app
    FROM pod_containers QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY resource_version DESC) = 1)"""

EVENTS = rf"""(
    WITH inputs AS (
        SELECT input_id, replace(regexp_escape(path_glob), '\*', '[^/]*') AS pattern,
               CASE WHEN tags IS NOT NULL THEN coalesce(try(from_json(tags, '["VARCHAR"]')), []) END AS tags
        FROM log_inputs),
    claims AS (
        SELECT file_path, input_id, tags, coalesce(list_contains(tags, 'kubernetes-container'), false) AS marked
        FROM (SELECT DISTINCT file_path FROM log_lines) JOIN inputs ON regexp_full_match(file_path, pattern))
    SELECT *, marked AND {_HAS_FIELDS} AS parsed,
           'logstash_' || if(marked, coalesce(tags[1], ''), 'default') || strftime(ts, '_%Y.%m.%d') AS index_name
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM log_lines) JOIN claims USING (file_path))"""

LOG_SHIP_TAG_ENRICH_SQL = f"""
    SELECT * FROM (SELECT event_id, input_id, tags, ts, message, {_CONTAINER_ID} AS container_id FROM {EVENTS})
    LEFT JOIN {_CONTAINERS} USING (container_id)"""

_CAPTURES = ", ".join(
    f"CASE WHEN parsed THEN regexp_extract(message, '{_PATTERN}', {group}) END AS log_{name}"
    for group, name in enumerate(_FIELDS, 1)
)

LOG_INDEX_DAILY_SQL = f"""
    SELECT event_id, input_id, index_name, parsed, CASE WHEN parsed OR NOT marked THEN ts END AS received_at,
           {_CAPTURES}, CASE WHEN NOT parsed THEN message END AS message
    FROM {EVENTS}"""

LOG_INPUT_COVERAGE_SQL = f"""
    WITH events AS {EVENTS}
    SELECT input_id, count(event_id) AS n_lines, count(DISTINCT (node, file_path)) FILTER (node IS NOT NULL) AS n_files,
           count(*) FILTER (marked AND NOT parsed) AS n_unparsed,
           min(event_id) FILTER (marked AND NOT parsed) AS first_unparsed
    FROM log_inputs LEFT JOIN events USING (input_id) GROUP BY ALL
    UNION ALL
    SELECT NULL, count(*), count(DISTINCT (node, file_path)), 0, NULL
    FROM log_lines ANTI JOIN events USING (event_id)"""

LOG_LEVELS_BY_WORKLOAD_SQL = f"""
    SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY hour_start, namespace, app) AS share
    FROM (
        SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, namespace, app,
               lower(regexp_extract(message, '{_PATTERN}', 3)) AS log_level,
               count(*) AS n_lines, count(DISTINCT container_id) AS n_containers
        FROM (SELECT *, {_CONTAINER_ID} AS container_id FROM log_lines) LEFT JOIN {_CONTAINERS} USING (container_id)
        WHERE container_id IS NOT NULL AND {_HAS_FIELDS} GROUP BY ALL)"""


def _last_value(key: str) -> str:
    return f"substr(list_filter(tokens, lambda token: starts_with(token, '{key}='))[-1], {len(key) + 2})"


LOG_KEY_VALUE_PARSE_SQL = f"""
    SELECT event_id, left(message, place - 1) AS date_text, {_last_value("mynode")} AS node,
           {_last_value("podName")} AS pod_name, {_last_value("namespace")} AS namespace,
           {_last_value("podIp")} AS pod_ip, {_last_value("serviceAccountName")} AS service_account,
           list_unique(list_transform(tokens, lambda token: split_part(token, '=', 1)))::INT AS n_keys
    FROM (
        SELECT event_id, message, strpos(message, ' mynode=') AS place,
               list_filter(string_split(substr(message, place), ' '), lambda token: strpos(token, '=') > 1) AS tokens
        FROM log_lines WHERE contains(message, ' mynode='))"""
