"""DuckDB SQL that states what several queries return, used to test the Spark plans.

The SQL reads the raw tables as views named after them and is written from
the table semantics with DuckDB's own hex, JSON and list functions, so a
decoding bug in the Spark operators cannot hide in both.  Shared steps are
common table expressions composed into each query's text.
"""

from __future__ import annotations

ALLOCATION_TOPIC = "0xdc9d40760308557d1377c2fe7c984ace9eb02d23b60a5f6f26be62c52431bc38"
TEN_POW_38 = "100000000000000000000000000000000000000"
Z24, Z32, Z48 = "'" + "0" * 24 + "'", "'" + "0" * 32 + "'", "'" + "0" * 48 + "'"


def _uint_word(expr: str) -> str:
    """A 64-digit lower-case word as DECIMAL(38,0); null when it is 10^38 or more."""
    low = f"try_cast('0x' || substr({expr}, 33, 32) AS UHUGEINT)"
    return (
        f"(CASE WHEN substr({expr}, 1, 32) = {Z32} AND {low} < {TEN_POW_38}::UHUGEINT "
        f"THEN {low}::DECIMAL(38,0) END)"
    )


def _long_word(expr: str) -> str:
    """A 64-digit lower-case word as BIGINT; null beyond 2^63 - 1."""
    return (
        f"(CASE WHEN substr({expr}, 1, 48) = {Z48} AND substr({expr}, 49, 1) <= '7' "
        f"THEN try_cast('0x' || substr({expr}, 49, 16) AS UBIGINT)::BIGINT END)"
    )


def _word(expr: str, i: int, start: int = 2) -> str:
    return f"substr({expr}, {start + 1 + 64 * i}, 64)"


def _addr(word: str) -> str:
    return f"('0x' || substr({word}, 25, 40))"


_H = "lower(data)"
_PADDED = " AND ".join(f"substr({_word(_H, i)}, 1, 24) = {Z24}" for i in (0, 1, 3, 5))

DECODED = f"""
decoded AS (
  SELECT *,
    CASE WHEN data IS NULL THEN 'null'
         WHEN NOT regexp_full_match(data, '0x[0-9a-fA-F]{{384}}') THEN 'format'
         WHEN NOT ({_PADDED}) THEN 'padding'
         WHEN {_long_word(_word(_H, 2))} IS NULL OR {_uint_word(_word(_H, 4))} IS NULL THEN 'overflow'
    END AS decode_error,
    {_addr(_word(_H, 0))} AS _donor, {_addr(_word(_H, 1))} AS _recipient_id,
    {_long_word(_word(_H, 2))} AS _round_id, {_addr(_word(_H, 3))} AS _token,
    {_uint_word(_word(_H, 4))} AS _amount, {_addr(_word(_H, 5))} AS _origin_address
  FROM attestations
)"""

_FIELDS = ["donor", "recipient_id", "round_id", "token", "amount", "origin_address"]
_DECODED_FIELDS = ", ".join(f"CASE WHEN decode_error IS NULL THEN _{f} END AS {f}" for f in _FIELDS)

INGESTED = f"""
ingested AS (
  SELECT uid, chain_id AS destination_chain, lower(attester) AS attester,
    lower(recipient) AS attestation_recipient, lower(txid) AS tx_hash, data,
    {", ".join("_" + f + " AS " + f for f in _FIELDS)}
  FROM (SELECT DISTINCT ON (uid) * FROM decoded ORDER BY uid)
  WHERE decode_error IS NULL
)"""

ELIGIBLE = """
eligible AS (
  SELECT * FROM ingested i
  WHERE EXISTS (SELECT 1 FROM grant_rounds g WHERE g.chain_id = i.destination_chain AND g.round_id = i.round_id)
)"""

DEPOSITS = """
deposits AS (
  SELECT DISTINCT ON (chain_id, lower(txhash))
    chain_id AS origin_chain, lower(txhash) AS tx_hash, lower(from_address) AS from_address,
    lower(to_address) AS to_address, 'Call Deposit V3' AS method,
    coalesce(
      try_cast(try_cast(trim(value_in_eth) AS DECIMAL(38,18))::DECIMAL(38,18) * 1000000000000000000::HUGEINT AS DECIMAL(38,0)),
      try_cast(trim(value_wei) AS DECIMAL(38,0))) AS value_wei,
    status AS tx_status
  FROM wrapper_txs
  WHERE method IN ('Call Deposit V3', '0x6fde4731')
)"""

ANSWERS = """
responses AS (
  SELECT origin_chain, lower(tx_hash) AS tx_hash, http_status, body, fetched_at,
    coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable
  FROM bridge_responses
),
last_row AS (
  SELECT origin_chain, tx_hash, arg_max(http_status, fetched_at) AS last_http_status
  FROM responses GROUP BY origin_chain, tx_hash
),
last_answer AS (
  SELECT origin_chain, tx_hash, arg_max(body, fetched_at) AS body
  FROM responses WHERE usable GROUP BY origin_chain, tx_hash
),
answers AS (
  SELECT l.origin_chain, l.tx_hash, a.body IS NOT NULL AS answered, l.last_http_status,
    json_extract_string(a.body, '$.status') AS bridge_status,
    json_extract_string(a.body, '$.message') AS message,
    try_cast(json_extract_string(a.body, '$.destinationChainId') AS BIGINT) AS destination_chain,
    lower(json_extract_string(a.body, '$.fillTxs[0].hash')) AS fill_tx_hash,
    (CASE WHEN a.body IS NOT NULL THEN coalesce(json_array_length(a.body, '$.fillTxs'), 0) END)::INTEGER AS fill_count
  FROM last_row l LEFT JOIN last_answer a ON a.origin_chain = l.origin_chain AND a.tx_hash = l.tx_hash
)"""

ENRICHED = """
enriched AS (
  SELECT d.*, a.bridge_status, a.message, a.fill_tx_hash, a.destination_chain
  FROM deposits d
  LEFT JOIN (SELECT * FROM answers WHERE answered) a ON a.origin_chain = d.origin_chain AND a.tx_hash = d.tx_hash
)"""

CORRECTED = """
corrections AS (
  SELECT DISTINCT origin_chain, lower(tx_hash) AS tx_hash, bridge_status, message,
    lower(fill_tx_hash) AS fill_tx_hash, destination_chain
  FROM bridge_corrections
),
corrected AS (
  SELECT e.origin_chain, e.tx_hash, e.from_address, e.to_address, e.method, e.value_wei, e.tx_status,
    CASE WHEN c.tx_hash IS NOT NULL THEN c.bridge_status ELSE e.bridge_status END AS bridge_status,
    CASE WHEN c.tx_hash IS NOT NULL THEN c.message ELSE e.message END AS message,
    CASE WHEN c.tx_hash IS NOT NULL THEN c.fill_tx_hash ELSE e.fill_tx_hash END AS fill_tx_hash,
    CASE WHEN c.tx_hash IS NOT NULL THEN c.destination_chain ELSE e.destination_chain END AS destination_chain,
    c.tx_hash IS NOT NULL AS corrected
  FROM enriched e LEFT JOIN corrections c ON c.origin_chain = e.origin_chain AND c.tx_hash = e.tx_hash
)"""

MATCHED = """
matched AS (
  SELECT a.*, d.origin_chain, d.tx_hash AS tx_hash_origin, d.from_address, d.to_address, d.message,
    d.fill_tx_hash, d.tx_hash IS NOT NULL AS matched
  FROM eligible a LEFT JOIN corrected d ON a.tx_hash = d.fill_tx_hash
)"""

CROSS = """
cross_chain AS (
  SELECT 'cross_chain' AS route, uid, donor, recipient_id, round_id, token, amount, origin_address,
    origin_chain, destination_chain, tx_hash_origin, tx_hash AS tx_hash_destination, from_address,
    to_address, attester, attestation_recipient, data, message, fill_tx_hash,
    NULL::VARCHAR AS method, NULL::DECIMAL(38,18) AS value_in_eth
  FROM matched
)"""

_IN = "lower(c.input)"
_LOG_DATA = "lower(lg.data)"
CALLS = f"""
allocations AS (
  SELECT DISTINCT ON (chain_id, lower(txhash))
    chain_id AS origin_chain, chain_id AS destination_chain, lower(txhash) AS tx_hash,
    lower(from_address) AS from_address, method, try_cast(trim(value_in_eth) AS DECIMAL(38,18)) AS value_in_eth,
    nullif(status, '') AS tx_status
  FROM pool_calls
  WHERE method = 'Allocate' AND status IS DISTINCT FROM 'Error(0)'
),
inputs AS (
  SELECT chain_id, lower(tx_hash) AS tx_hash, arg_max(input, fetched_at) AS input
  FROM call_inputs GROUP BY chain_id, lower(tx_hash)
),
receipts AS (
  SELECT chain_id, lower(tx_hash) AS tx_hash, arg_max({{'status': status, 'logs': logs}}, fetched_at) AS r
  FROM call_receipts GROUP BY chain_id, lower(tx_hash)
),
alloc_logs AS (
  SELECT chain_id, tx_hash, arg_min(lg, lg.log_index) AS lg
  FROM (SELECT chain_id, tx_hash, unnest(r.logs) AS lg FROM receipts)
  WHERE lower(lg.topics[1]) = '{ALLOCATION_TOPIC}'
  GROUP BY chain_id, tx_hash
),
events AS (
  SELECT chain_id, tx_hash,
    regexp_full_match(lower(lg.topics[2]), '0x[0-9a-f]{{40,}}')
      AND regexp_full_match({_LOG_DATA}, '0x[0-9a-f]{{256,}}')
      AND {_uint_word(_word(_LOG_DATA, 0))} IS NOT NULL AS decode_ok,
    '0x' || right(lower(lg.topics[2]), 40) AS recipient_id,
    {_uint_word(_word(_LOG_DATA, 0))} AS amount,
    {_addr(_word(_LOG_DATA, 1))} AS token,
    {_addr(_word(_LOG_DATA, 2))} AS donor,
    {_addr(_word(_LOG_DATA, 3))} AS origin_address
  FROM alloc_logs
),
calls AS (
  SELECT a.*, i.input, rc.r.status AS receipt_status, rc.r.logs AS logs, rc.tx_hash IS NOT NULL AS has_receipt,
    e.tx_hash IS NOT NULL AS has_log, coalesce(e.decode_ok, false) AS decode_ok,
    CASE WHEN e.decode_ok THEN e.recipient_id END AS recipient_id,
    CASE WHEN e.decode_ok THEN e.amount END AS amount,
    CASE WHEN e.decode_ok THEN e.token END AS token,
    CASE WHEN e.decode_ok THEN e.donor END AS donor,
    CASE WHEN e.decode_ok THEN e.origin_address END AS origin_address,
    CASE WHEN regexp_full_match({_IN.replace('c.', 'i.')}, '0x[0-9a-f]*')
          AND length(i.input) - 10 >= 192
          AND ({_uint_word(_word(_IN.replace('c.', 'i.'), 1, 10))}::DOUBLE + 32
               + {_uint_word(_word(_IN.replace('c.', 'i.'), 2, 10))}::DOUBLE) <= floor((length(i.input) - 10) / 2)
         THEN {_long_word(_word(_IN.replace('c.', 'i.'), 0, 10))} END AS round_id
  FROM allocations a
  LEFT JOIN inputs i ON i.chain_id = a.origin_chain AND i.tx_hash = a.tx_hash
  LEFT JOIN receipts rc ON rc.chain_id = a.origin_chain AND rc.tx_hash = a.tx_hash
  LEFT JOIN events e ON e.chain_id = a.origin_chain AND e.tx_hash = a.tx_hash
)"""

SAME = """
same_chain AS (
  SELECT 'same_chain' AS route, NULL::VARCHAR AS uid, donor, recipient_id, round_id, token, amount,
    origin_address, origin_chain, destination_chain, tx_hash AS tx_hash_origin, tx_hash AS tx_hash_destination,
    from_address, NULL::VARCHAR AS to_address, NULL::VARCHAR AS attester, NULL::VARCHAR AS attestation_recipient,
    NULL::VARCHAR AS data, NULL::VARCHAR AS message, NULL::VARCHAR AS fill_tx_hash, method, value_in_eth
  FROM calls c
  WHERE has_log AND decode_ok
    AND EXISTS (SELECT 1 FROM grant_rounds g WHERE g.chain_id = c.origin_chain AND g.round_id = c.round_id)
)"""

COMBINED = """
combined AS (SELECT * FROM cross_chain UNION ALL SELECT * FROM same_chain),
scoped AS (SELECT route AS scope, * FROM combined UNION ALL SELECT 'combined' AS scope, * FROM combined)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_CROSS_BASE = (DECODED, INGESTED, ELIGIBLE, DEPOSITS, ANSWERS, ENRICHED, CORRECTED, MATCHED, CROSS)
_ALL = (*_CROSS_BASE, CALLS, SAME, COMBINED)

DECODE_ATTESTATION_PAYLOADS = _with(DECODED) + f"SELECT uid, {_DECODED_FIELDS}, decode_error FROM decoded"

INGEST_ATTESTATIONS = _with(DECODED, INGESTED) + "SELECT * FROM ingested"

INGEST_DEPOSITS = _with(DEPOSITS) + "SELECT * FROM deposits"

LATEST_BRIDGE_ANSWERS = _with(ANSWERS) + "SELECT * FROM answers"

ENRICH_DEPOSITS = _with(DEPOSITS, ANSWERS, ENRICHED) + (
    "SELECT origin_chain, tx_hash, from_address, to_address, method, bridge_status, message, fill_tx_hash, "
    "destination_chain FROM enriched"
)

APPLY_BRIDGE_CORRECTIONS = _with(DEPOSITS, ANSWERS, ENRICHED, CORRECTED) + (
    "SELECT origin_chain, tx_hash, from_address, to_address, method, bridge_status, message, fill_tx_hash, "
    "destination_chain, corrected FROM corrected"
)

ELIGIBLE_ROUND_FILTER = _with(DECODED, INGESTED, ELIGIBLE) + (
    "SELECT uid, destination_chain, donor, recipient_id, round_id, token, amount, origin_address, tx_hash FROM eligible"
)

MATCH_FILLS = _with(*_CROSS_BASE[:-1]) + (
    "SELECT uid, tx_hash AS tx_hash_destination, destination_chain, origin_chain, tx_hash_origin, from_address, "
    "matched FROM matched"
)

CROSS_CHAIN_DONATIONS = _with(*_CROSS_BASE) + "SELECT * FROM cross_chain"

INGEST_ALLOCATIONS = _with(CALLS) + "SELECT * FROM allocations"

SAME_CHAIN_DONATIONS = _with(CALLS, SAME) + "SELECT * FROM same_chain"

COMBINED_DONATIONS = _with(*_ALL) + "SELECT * EXCLUDE (scope) FROM scoped WHERE scope = 'combined'"

CALL_FETCH_GAPS = _with(CALLS) + """
SELECT origin_chain, tx_hash,
  CASE WHEN input IS NULL THEN 'no_input' WHEN NOT has_receipt THEN 'no_receipt'
       WHEN receipt_status IS NULL THEN 'pending_receipt' WHEN receipt_status = 0 THEN 'failed_receipt'
       WHEN NOT has_log THEN 'no_log' END AS gap
FROM calls WHERE gap IS NOT NULL"""

ORIGIN_CHAIN_REPORT = _with(*_ALL) + """
SELECT scope, origin_chain, count(amount) AS transaction_count,
  round_even(sum(amount)::DOUBLE / 1e18, 6) AS total_amount,
  round_even(sum(amount)::DOUBLE / 1e18 / count(amount), 6) AS average_amount,
  round_even(median(amount::DOUBLE) / 1e18, 6) AS median_amount
FROM scoped WHERE origin_chain IS NOT NULL GROUP BY scope, origin_chain ORDER BY scope, origin_chain"""

ROUND_REPORT = _with(*_ALL) + """
SELECT *, printf('%.2f%%', round_even(percentage, 2)) AS label FROM (
  SELECT scope, round_id, count(*) AS count,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS percentage
  FROM scoped WHERE round_id IS NOT NULL GROUP BY scope, round_id)
ORDER BY scope, round_id"""

TOP_DONORS = _with(*_ALL) + """
SELECT scope, rank, donor, count FROM (
  SELECT scope, donor, count(*) AS count,
    row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, donor) AS rank
  FROM scoped WHERE donor IS NOT NULL GROUP BY scope, donor)
WHERE rank <= 10"""

TOP_RECIPIENTS = _with(*_ALL) + """
SELECT scope, rank, recipient_id, count FROM (
  SELECT scope, recipient_id, count(*) AS count,
    row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, recipient_id) AS rank
  FROM scoped WHERE recipient_id IS NOT NULL GROUP BY scope, recipient_id)
WHERE rank <= 10"""

DONOR_AMOUNT_STATS = _with(*_ALL) + """
SELECT scope, donor, count(*) AS donations, sum(amount)::DOUBLE / 1e18 AS total_amount,
  sum(amount)::DOUBLE / 1e18 / count(amount) AS mean_amount, median(amount::DOUBLE) / 1e18 AS median_amount
FROM scoped WHERE donor IS NOT NULL GROUP BY scope, donor"""

CHAIN_FLOW_EDGES = _with(*_ALL) + """
SELECT origin_chain, destination_chain, count(*) AS count, sum(amount)::DOUBLE / 1e18 AS amount_eth
FROM combined WHERE origin_chain IS NOT NULL AND destination_chain IS NOT NULL
GROUP BY origin_chain, destination_chain"""

AMOUNT_HISTOGRAM = _with(*_ALL) + """
, bounds AS (SELECT scope, min(amount) AS lo, max(amount) AS hi FROM scoped WHERE amount IS NOT NULL GROUP BY scope),
bins AS (
  SELECT b.scope, g.bin, b.lo, b.hi FROM bounds b,
  LATERAL (SELECT unnest(range(0, CASE WHEN b.hi = b.lo THEN 1 ELSE 60 END)) AS bin) g
),
counts AS (
  SELECT s.scope,
    CASE WHEN b.hi = b.lo THEN 0
         ELSE least(((s.amount - b.lo)::HUGEINT * 60) // (b.hi - b.lo)::HUGEINT, 59) END AS bin,
    count(*) AS count
  FROM scoped s JOIN bounds b ON b.scope = s.scope WHERE s.amount IS NOT NULL GROUP BY ALL
)
SELECT bins.scope, bins.bin::INTEGER AS bin,
  (bins.lo::DOUBLE / 1e18) + bins.bin * ((bins.hi - bins.lo)::DOUBLE / 1e18) / 60 AS lower,
  CASE WHEN bins.hi = bins.lo THEN bins.hi::DOUBLE / 1e18
       ELSE (bins.lo::DOUBLE / 1e18) + (bins.bin + 1) * ((bins.hi - bins.lo)::DOUBLE / 1e18) / 60 END AS upper,
  coalesce(counts.count, 0) AS count
FROM bins LEFT JOIN counts ON counts.scope = bins.scope AND counts.bin = bins.bin"""

_ENTITY_STATS = """
, donor_stats AS (
  SELECT scope, donor AS k, count(*) AS n, sum(amount)::DOUBLE / 1e18 / count(amount) AS mean_amount,
    median(amount::DOUBLE) / 1e18 AS median_amount
  FROM scoped WHERE donor IS NOT NULL GROUP BY scope, donor
),
recipient_stats AS (
  SELECT scope, recipient_id AS k, count(*) AS n, sum(amount)::DOUBLE / 1e18 / count(amount) AS mean_amount,
    median(amount::DOUBLE) / 1e18 AS median_amount
  FROM scoped WHERE recipient_id IS NOT NULL GROUP BY scope, recipient_id
),
scopes AS (SELECT unnest(['cross_chain', 'same_chain', 'combined']) AS scope),
d AS (
  SELECT scope, count(*) AS groups, avg(mean_amount) AS mean_of_means, median(median_amount) AS median_of_medians,
    arg_min(k, {'n': -n, 'k': k}) AS top, max(n) AS top_count
  FROM donor_stats GROUP BY scope
),
r AS (
  SELECT scope, count(*) AS groups, avg(mean_amount) AS mean_of_means, median(median_amount) AS median_of_medians,
    arg_min(k, {'n': -n, 'k': k}) AS top, max(n) AS top_count
  FROM recipient_stats GROUP BY scope
)
"""

DONATION_SUMMARY = (
    _with(*_ALL).rstrip("\n") + _ENTITY_STATS + """
, tot AS (
  SELECT scope, count(*) AS total_donations, sum(amount) AS tw, median(amount::DOUBLE) / 1e18 AS median_amount
  FROM scoped GROUP BY scope
)
SELECT s.scope,
  coalesce(tot.total_donations, 0) AS total_donations,
  coalesce(d.groups, 0) AS unique_donors,
  coalesce(r.groups, 0) AS unique_recipients,
  tot.tw::DOUBLE / 1e18 / tot.total_donations AS average_amount,
  tot.median_amount,
  coalesce(tot.tw::DOUBLE / 1e18, 0) AS total_amount,
  coalesce(tot.tw::VARCHAR, '0') AS total_amount_wei,
  d.top AS top_donor, r.top AS top_recipient, d.top_count AS top_donor_count, r.top_count AS top_recipient_count,
  d.mean_of_means AS mean_of_donor_means, d.median_of_medians AS median_of_donor_medians,
  r.mean_of_means AS mean_of_recipient_means, r.median_of_medians AS median_of_recipient_medians
FROM scopes s LEFT JOIN tot USING (scope) LEFT JOIN d USING (scope) LEFT JOIN r USING (scope)"""
)

TYPICAL_ENTITY_AMOUNTS = _with(*_ALL).rstrip("\n") + _ENTITY_STATS + """
SELECT s.scope, e.entity, coalesce(x.groups, 0) AS groups, x.mean_of_means, x.median_of_medians
FROM scopes s CROSS JOIN (SELECT unnest(['donor', 'recipient']) AS entity) e
LEFT JOIN (SELECT 'donor' AS entity, * FROM d UNION ALL SELECT 'recipient' AS entity, * FROM r) x
  ON x.scope = s.scope AND x.entity = e.entity"""

RECIPIENT_AMOUNT_STATS = _with(*_ALL) + """
SELECT scope, recipient_id, count(*) AS donations, count(DISTINCT donor) AS unique_donors,
  sum(amount)::DOUBLE / 1e18 AS total_amount, sum(amount)::DOUBLE / 1e18 / count(amount) AS mean_amount,
  median(amount::DOUBLE) / 1e18 AS median_amount
FROM scoped WHERE recipient_id IS NOT NULL GROUP BY scope, recipient_id"""

_TRIMMED = "regexp_replace(regexp_replace(printf('%.2f', {x}), '(\\.\\d*?)0+$', '\\1'), '\\.$', '') || '%'"

ORIGIN_CHAIN_SHARES = _with(*_ALL) + f"""
, report AS (
  SELECT origin_chain, count(amount) AS transaction_count,
    round_even(sum(amount)::DOUBLE / 1e18, 6) AS total_amount,
    round_even(sum(amount)::DOUBLE / 1e18 / count(amount), 6) AS average_amount,
    round_even(median(amount::DOUBLE) / 1e18, 6) AS median_amount
  FROM combined WHERE origin_chain IS NOT NULL GROUP BY origin_chain),
shares AS (
  SELECT *,
    round_even(100.0 * transaction_count / nullif(sum(transaction_count) OVER (), 0), 2) AS transactions_pct,
    round_even(100.0 * total_amount / nullif(sum(total_amount) OVER (), 0), 2) AS amount_pct
  FROM report)
SELECT *, {_TRIMMED.format(x="transactions_pct")} AS transactions_label,
  {_TRIMMED.format(x="amount_pct")} AS amount_label
FROM shares"""

DONATION_DISTRIBUTION = _with(*_ALL) + """
, pairs AS (
  SELECT scope, 'origin_chain' AS dimension, origin_chain AS value FROM scoped
  UNION ALL SELECT scope, 'destination_chain', destination_chain FROM scoped
  UNION ALL SELECT scope, 'round_id', round_id FROM scoped)
SELECT *, printf('%.1f%%', round_even(share, 1)) AS label FROM (
  SELECT scope, dimension, value, count(*) AS count,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scope, dimension) AS share
  FROM pairs WHERE value IS NOT NULL GROUP BY scope, dimension, value)"""

TOKEN_BREAKDOWN = _with(*_ALL) + """
SELECT route, token, count(*) AS donations, sum(amount)::DECIMAL(38,0) AS total_amount_raw,
  count(DISTINCT donor) AS unique_donors
FROM combined GROUP BY route, token"""

ORIGIN_ROUND_MATRIX = _with(*_ALL) + """
SELECT origin_chain, round_id, count(*) AS count, sum(amount)::DOUBLE / 1e18 AS amount_eth,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY round_id) AS round_share
FROM combined WHERE origin_chain IS NOT NULL GROUP BY origin_chain, round_id"""

DISTINCT_CHAINS = _with(*_ALL) + """
, sides AS (
  SELECT origin_chain AS chain_id, 1 AS o, 0 AS d FROM combined
  UNION ALL SELECT destination_chain, 0, 1 FROM combined)
SELECT s.chain_id, l.name, l.color, sum(s.o)::BIGINT AS as_origin, sum(s.d)::BIGINT AS as_destination
FROM sides s LEFT JOIN chain_labels l ON l.chain_id = s.chain_id
WHERE s.chain_id IS NOT NULL GROUP BY s.chain_id, l.name, l.color"""

DONOR_ROUTE_OVERLAP = _with(*_ALL) + """
SELECT donor,
  CASE WHEN cross_chain_count > 0 AND same_chain_count > 0 THEN 'both'
       WHEN cross_chain_count > 0 THEN 'cross_chain' ELSE 'same_chain' END AS routes,
  cross_chain_count, same_chain_count, cross_chain_eth, same_chain_eth
FROM (
  SELECT donor,
    count(*) FILTER (WHERE route = 'cross_chain') AS cross_chain_count,
    count(*) FILTER (WHERE route = 'same_chain') AS same_chain_count,
    coalesce(sum(amount) FILTER (WHERE route = 'cross_chain')::DOUBLE / 1e18, 0.0) AS cross_chain_eth,
    coalesce(sum(amount) FILTER (WHERE route = 'same_chain')::DOUBLE / 1e18, 0.0) AS same_chain_eth
  FROM combined WHERE donor IS NOT NULL GROUP BY donor)"""

ROUND_TOTALS_BY_CHAIN = _with(*_ALL) + """
SELECT t.destination_chain, t.round_id, g.name, t.donations, t.cross_chain, t.same_chain, t.unique_donors,
  t.unique_recipients, t.total_amount_wei::DECIMAL(38,0) AS total_amount_wei, t.total_amount_wei::DOUBLE / 1e18 AS total_eth
FROM (
  SELECT destination_chain, round_id, count(*) AS donations,
    count(*) FILTER (WHERE route = 'cross_chain') AS cross_chain,
    count(*) FILTER (WHERE route = 'same_chain') AS same_chain,
    count(DISTINCT donor) AS unique_donors, count(DISTINCT recipient_id) AS unique_recipients,
    sum(amount) AS total_amount_wei
  FROM combined GROUP BY destination_chain, round_id) t
LEFT JOIN (SELECT chain_id, round_id, min(name) AS name FROM grant_rounds GROUP BY chain_id, round_id) g
  ON g.chain_id = t.destination_chain AND g.round_id = t.round_id"""

DUPLICATE_FILL_HASHES = _with(DEPOSITS, ANSWERS, ENRICHED, CORRECTED) + """
SELECT fill_tx_hash, count(*) AS deposits, list_sort(list(tx_hash)) AS deposit_hashes,
  list_sort(list(DISTINCT origin_chain)) AS origin_chains
FROM corrected WHERE fill_tx_hash IS NOT NULL GROUP BY fill_tx_hash HAVING count(*) >= 2"""

def _calldata_round(input_expr: str) -> str:
    """Word 0 of lower-case calldata as BIGINT, null unless the input is hex with a ``bytes`` argument that fits."""
    return (
        f"CASE WHEN regexp_full_match({input_expr}, '0x[0-9a-f]*') AND length({input_expr}) - 10 >= 192 "
        f"AND ({_uint_word(_word(input_expr, 1, 10))}::DOUBLE + 32 + {_uint_word(_word(input_expr, 2, 10))}::DOUBLE)"
        f" <= floor((length({input_expr}) - 10) / 2) THEN {_long_word(_word(input_expr, 0, 10))} END"
    )


DECODE_CALLDATA_ROUNDS = f"""
SELECT chain_id, tx_hash, fetched_at, {_calldata_round("lower(input)")} AS round_id,
  {_calldata_round("lower(input)")} IS NOT NULL AS decode_ok
FROM call_inputs"""

_EVENT_DATA = "lower(lg.data)"
DECODE_ALLOCATION_EVENTS = f"""
WITH firsts AS (
  SELECT chain_id, tx_hash, fetched_at,
    list_min(list_filter(logs, lambda x: lower(x.topics[1]) = '{ALLOCATION_TOPIC}')) AS lg
  FROM call_receipts
),
flagged AS (
  SELECT *, lg IS NOT NULL AS has_log,
    coalesce(regexp_full_match(lower(lg.topics[2]), '0x[0-9a-f]{{40,}}')
      AND regexp_full_match({_EVENT_DATA}, '0x[0-9a-f]{{256,}}')
      AND {_uint_word(_word(_EVENT_DATA, 0))} IS NOT NULL, false) AS decode_ok
  FROM firsts
)
SELECT chain_id, tx_hash, fetched_at, has_log,
  CASE WHEN decode_ok THEN '0x' || right(lower(lg.topics[2]), 40) END AS recipient_id,
  CASE WHEN decode_ok THEN {_uint_word(_word(_EVENT_DATA, 0))} END AS amount,
  CASE WHEN decode_ok THEN {_addr(_word(_EVENT_DATA, 1))} END AS token,
  CASE WHEN decode_ok THEN {_addr(_word(_EVENT_DATA, 2))} END AS donor,
  CASE WHEN decode_ok THEN {_addr(_word(_EVENT_DATA, 3))} END AS origin_address,
  decode_ok
FROM flagged"""

UNMATCHED_DEPOSITS = _with(DECODED, INGESTED, DEPOSITS, ANSWERS, ENRICHED, CORRECTED) + """
SELECT origin_chain, tx_hash, from_address, bridge_status, fill_tx_hash, destination_chain, tx_status, corrected
FROM corrected d
WHERE d.fill_tx_hash IS NULL
   OR NOT EXISTS (SELECT 1 FROM ingested i WHERE i.tx_hash = d.fill_tx_hash)"""

INELIGIBLE_ROUND_COUNTS = _with(DECODED, INGESTED, CALLS) + """
, dropped AS (
  SELECT 'cross_chain' AS route, destination_chain AS chain_id, round_id, amount FROM ingested i
  WHERE NOT EXISTS (SELECT 1 FROM grant_rounds g WHERE g.chain_id = i.destination_chain AND g.round_id = i.round_id)
  UNION ALL
  SELECT 'same_chain', origin_chain, round_id, amount FROM calls c
  WHERE has_log AND decode_ok
    AND NOT EXISTS (SELECT 1 FROM grant_rounds g WHERE g.chain_id = c.origin_chain AND g.round_id = c.round_id))
SELECT route, chain_id, round_id, count(*) AS rows, sum(amount)::DECIMAL(38,0) AS amount_wei
FROM dropped GROUP BY route, chain_id, round_id"""

ATTACH_CALL_DATA = _with(CALLS) + "SELECT origin_chain, tx_hash, input, receipt_status, logs FROM calls"

_MISSING_FIELDS = ["round_id", "recipient_id", "amount", "token", "donor", "origin_address"]
AUDIT_MISSING_FIELDS = _with(CALLS) + f"""
SELECT origin_chain, tx_hash, {", ".join(_MISSING_FIELDS)},
  list_filter([{", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in _MISSING_FIELDS)}], lambda x: x IS NOT NULL) AS missing
FROM calls
WHERE {" OR ".join(f"{f} IS NULL" for f in _MISSING_FIELDS)}"""

CORRECTION_AUDIT = _with(DEPOSITS, ANSWERS, ENRICHED, CORRECTED) + """
SELECT c.origin_chain, c.tx_hash, e.tx_hash IS NOT NULL AS applied,
  e.bridge_status AS old_bridge_status, e.fill_tx_hash AS old_fill_tx_hash, c.fill_tx_hash AS new_fill_tx_hash,
  e.tx_hash IS NOT NULL AND (c.bridge_status IS DISTINCT FROM e.bridge_status OR c.message IS DISTINCT FROM e.message
    OR c.fill_tx_hash IS DISTINCT FROM e.fill_tx_hash OR c.destination_chain IS DISTINCT FROM e.destination_chain) AS changed
FROM corrections c LEFT JOIN enriched e ON e.origin_chain = c.origin_chain AND e.tx_hash = c.tx_hash"""

BRIDGE_ANSWER_QUALITY = _with(DEPOSITS, ANSWERS, ENRICHED, CORRECTED) + """
SELECT d.origin_chain,
  CASE WHEN a.tx_hash IS NULL THEN 'no_answer' WHEN NOT a.answered THEN 'error_' || a.last_http_status
       WHEN a.fill_tx_hash IS NULL THEN 'no_fill' WHEN a.fill_count > 1 THEN 'multi_fill' ELSE 'filled' END AS outcome,
  count(*) AS deposits, count(c.tx_hash) AS corrected
FROM deposits d
LEFT JOIN answers a ON a.origin_chain = d.origin_chain AND a.tx_hash = d.tx_hash
LEFT JOIN corrections c ON c.origin_chain = d.origin_chain AND c.tx_hash = d.tx_hash
GROUP BY ALL"""

DECODE_ERROR_REPORT = _with(DECODED, CALLS) + """
, call_errors AS (
  SELECT origin_chain AS chain_id, tx_hash, 'log_data' AS reason FROM calls WHERE has_log AND NOT decode_ok
  UNION ALL SELECT origin_chain, tx_hash, 'calldata' FROM calls WHERE round_id IS NULL)
SELECT 'attestation' AS source, chain_id, decode_error AS reason, count(DISTINCT uid) AS rows, min(uid) AS first_id
FROM decoded WHERE decode_error IS NOT NULL GROUP BY chain_id, decode_error
UNION ALL
SELECT 'allocation', chain_id, reason, count(DISTINCT tx_hash), min(tx_hash)
FROM call_errors GROUP BY chain_id, reason"""

ORACLES = {
    "decode_attestation_payloads": DECODE_ATTESTATION_PAYLOADS,
    "ingest_attestations": INGEST_ATTESTATIONS,
    "ingest_deposits": INGEST_DEPOSITS,
    "latest_bridge_answers": LATEST_BRIDGE_ANSWERS,
    "enrich_deposits": ENRICH_DEPOSITS,
    "apply_bridge_corrections": APPLY_BRIDGE_CORRECTIONS,
    "eligible_round_filter": ELIGIBLE_ROUND_FILTER,
    "match_fills": MATCH_FILLS,
    "cross_chain_donations": CROSS_CHAIN_DONATIONS,
    "ingest_allocations": INGEST_ALLOCATIONS,
    "same_chain_donations": SAME_CHAIN_DONATIONS,
    "combined_donations": COMBINED_DONATIONS,
    "call_fetch_gaps": CALL_FETCH_GAPS,
    "origin_chain_report": ORIGIN_CHAIN_REPORT,
    "round_report": ROUND_REPORT,
    "top_donors": TOP_DONORS,
    "top_recipients": TOP_RECIPIENTS,
    "donor_amount_stats": DONOR_AMOUNT_STATS,
    "chain_flow_edges": CHAIN_FLOW_EDGES,
    "amount_histogram": AMOUNT_HISTOGRAM,
    "donation_summary": DONATION_SUMMARY,
    "typical_entity_amounts": TYPICAL_ENTITY_AMOUNTS,
    "recipient_amount_stats": RECIPIENT_AMOUNT_STATS,
    "origin_chain_shares": ORIGIN_CHAIN_SHARES,
    "donation_distribution": DONATION_DISTRIBUTION,
    "token_breakdown": TOKEN_BREAKDOWN,
    "origin_round_matrix": ORIGIN_ROUND_MATRIX,
    "distinct_chains": DISTINCT_CHAINS,
    "donor_route_overlap": DONOR_ROUTE_OVERLAP,
    "round_totals_by_chain": ROUND_TOTALS_BY_CHAIN,
    "duplicate_fill_hashes": DUPLICATE_FILL_HASHES,
    "decode_calldata_rounds": DECODE_CALLDATA_ROUNDS,
    "decode_allocation_events": DECODE_ALLOCATION_EVENTS,
    "unmatched_deposits": UNMATCHED_DEPOSITS,
    "ineligible_round_counts": INELIGIBLE_ROUND_COUNTS,
    "attach_call_data": ATTACH_CALL_DATA,
    "audit_missing_fields": AUDIT_MISSING_FIELDS,
    "correction_audit": CORRECTION_AUDIT,
    "bridge_answer_quality": BRIDGE_ANSWER_QUALITY,
    "decode_error_report": DECODE_ERROR_REPORT,
}


def load_all() -> dict[str, str]:
    """Map query name to its DuckDB SQL."""
    return dict(ORACLES)
