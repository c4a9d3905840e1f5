"""DuckDB SQL that states what the reconciliation, round and CSV queries return."""

from __future__ import annotations

from grantscope.plans.oracle_sql import ANSWERS, CORRECTED, DECODED, DEPOSITS, ENRICHED, INGESTED, _ALL, _with

_PAID = _with(DECODED, INGESTED, DEPOSITS, ANSWERS, ENRICHED, CORRECTED)

DEPOSIT_VALUE_RECONCILIATION = _PAID + """
, attested AS (SELECT tx_hash, count(*) AS attestations, sum(amount)::DECIMAL(38,0) AS attested_wei FROM ingested GROUP BY tx_hash)
SELECT origin_chain, d.tx_hash, fill_tx_hash, value_wei, attestations, attested_wei, value_wei - attested_wei AS gap_wei,
  CASE WHEN attested_wei <> 0 THEN 100 * (value_wei - attested_wei)::DOUBLE / attested_wei::DOUBLE END AS gap_percent
FROM corrected d JOIN attested a ON a.tx_hash = d.fill_tx_hash"""

LATE_BRIDGE_FILLS = _with(ANSWERS) + """
, told AS (SELECT *, json_extract_string(body, '$.status') AS s, lower(json_extract_string(body, '$.fillTxs[0].hash')) AS h FROM responses WHERE usable),
p AS (SELECT origin_chain, tx_hash, min(fetched_at) AS pending_at FROM told WHERE s = 'pending' GROUP BY ALL),
f AS (SELECT origin_chain, tx_hash, pending_at, min(fetched_at) AS filled_at FROM told JOIN p USING (origin_chain, tx_hash)
      WHERE s = 'filled' AND fetched_at > pending_at GROUP BY ALL)
SELECT f.origin_chain, f.tx_hash, pending_at, filled_at, epoch(filled_at - pending_at) AS delay_seconds,
  (SELECT min(h) FROM told t WHERE t.origin_chain = f.origin_chain AND t.tx_hash = f.tx_hash AND t.fetched_at = filled_at AND s = 'filled') AS fill_tx_hash
FROM f"""

HOURLY_DONATIONS = _with(*_ALL) + """
, timed AS (
  SELECT c.*, CASE WHEN route = 'cross_chain' THEN (SELECT min(time) FROM attestations a WHERE a.uid = c.uid)
    ELSE (SELECT min(unix_timestamp) FROM pool_calls p WHERE p.chain_id = c.origin_chain AND lower(p.txhash) = c.tx_hash_origin) END AS t
  FROM combined c)
SELECT route, destination_chain, to_timestamp(t - t % 3600) AS hour_start, count(*) AS donations,
  count(DISTINCT donor) AS donors, sum(amount)::DECIMAL(38,0) AS amount_wei
FROM timed GROUP BY ALL"""

QUADRATIC_MATCH_SHARES = _with(*_ALL) + """
, gifts AS (SELECT destination_chain, round_id, recipient_id, donor, sum(amount) AS wei, sum(amount)::DOUBLE / 1e18 AS eth FROM combined GROUP BY ALL),
weights AS (
  SELECT destination_chain, round_id, recipient_id, count(*) AS donors, sum(wei)::DECIMAL(38,0) AS amount_wei,
    CASE WHEN count(*) FILTER (wei > 0) < 2 THEN 0 ELSE greatest(0, sum(sqrt(eth)) ** 2 - sum(eth)) END AS match_weight
  FROM gifts GROUP BY ALL)
SELECT *, match_weight / nullif(sum(match_weight) OVER (PARTITION BY destination_chain, round_id), 0) AS match_share FROM weights"""

SUGGEST_BRIDGE_CORRECTIONS = _PAID + """
, lost AS (
  SELECT * FROM corrected d WHERE tx_status IS DISTINCT FROM 'Error(0)' AND value_wei IS NOT NULL
    AND (fill_tx_hash IS NULL OR NOT EXISTS (SELECT 1 FROM ingested i WHERE i.tx_hash = d.fill_tx_hash))),
orphans AS (SELECT * FROM ingested i WHERE tx_hash IS NOT NULL AND NOT EXISTS (SELECT 1 FROM corrected d WHERE d.fill_tx_hash = i.tx_hash)),
pairs AS (
  SELECT l.origin_chain, l.tx_hash, 'filled' AS bridge_status, o.tx_hash AS fill_tx_hash, o.destination_chain, o.uid, value_wei, amount
  FROM lost l JOIN orphans o ON l.from_address = o.donor
  WHERE value_wei >= amount AND value_wei::HUGEINT * 20 <= amount::HUGEINT * 21)
SELECT * FROM pairs
QUALIFY count(*) OVER (PARTITION BY origin_chain, tx_hash) = 1 AND count(*) OVER (PARTITION BY uid) = 1"""

DONATION_SUMMARY_BY_ROUND = _with(*_ALL) + """
, r AS (SELECT destination_chain, round_id, donor, recipient_id, amount::DOUBLE / 1e18 AS eth FROM combined),
d AS (SELECT destination_chain, round_id, donor AS k, count(*) AS n, avg(eth) AS mean, median(eth) AS mid FROM r GROUP BY ALL),
g AS (SELECT destination_chain, round_id, recipient_id AS k, count(*) AS n, avg(eth) AS mean, median(eth) AS mid FROM r GROUP BY ALL),
ds AS (SELECT destination_chain, round_id, count(*) AS groups, arg_min(k, {'n': -n, 'k': k}) AS top, max(n) AS most, avg(mean) AS means, median(mid) AS mids FROM d GROUP BY ALL),
gs AS (SELECT destination_chain, round_id, count(*) AS groups, arg_min(k, {'n': -n, 'k': k}) AS top, max(n) AS most, avg(mean) AS means, median(mid) AS mids FROM g GROUP BY ALL),
t AS (SELECT destination_chain, round_id, count(*) AS n, avg(eth) AS mean, median(eth) AS mid, sum(eth) AS total FROM r GROUP BY ALL)
SELECT destination_chain, round_id, t.n AS total_donations, ds.groups AS unique_donors, gs.groups AS unique_recipients,
  t.mean AS average_amount, t.mid AS median_amount, t.total AS total_amount, ds.top AS top_donor, gs.top AS top_recipient,
  ds.most AS top_donor_count, gs.most AS top_recipient_count, ds.means AS mean_of_donor_means, ds.mids AS median_of_donor_medians,
  gs.means AS mean_of_recipient_means, gs.mids AS median_of_recipient_medians
FROM t JOIN ds USING (destination_chain, round_id) JOIN gs USING (destination_chain, round_id)"""

_FIELD = "nullif(fields[list_position(names, '{}')], '')"
_SPLIT = "str_split_regex(regexp_replace(regexp_replace({}, '\\r$', ''), '^\\x{{FEFF}}?\"|\"$', '', 'g'), '\"?,\"?')"
_LINES = f"""WITH heads AS (SELECT file_id, {_SPLIT.format("ltrim(line, chr(65279))")} AS names FROM export_lines WHERE line_no = 1),
parsed AS (SELECT source, chain_id, names, {_SPLIT.format("line")} AS fields FROM export_lines JOIN heads USING (file_id) WHERE line_no > 1)
"""


def _named(name: str) -> str:
    return _FIELD.format(name)


# None of the quoted fields of these tables holds a comma, so splitting at commas states what a CSV reader returns.
READ_ATTESTATION_CSV = _LINES + f"""SELECT DISTINCT ON (uid) {_named("id")} AS uid, chain_id, {_named("attester")} AS attester, {_named("recipient")} AS recipient,
  {_named("txid")} AS txid, {_named("data")} AS data, {_named("time")}::BIGINT AS time, {_named("timeCreated")}::BIGINT AS time_created
FROM parsed WHERE source = 'attestations'"""

RECONCILIATION_ORACLES = {
    "deposit_value_reconciliation": DEPOSIT_VALUE_RECONCILIATION,
    "late_bridge_fills": LATE_BRIDGE_FILLS,
    "hourly_donations": HOURLY_DONATIONS,
    "quadratic_match_shares": QUADRATIC_MATCH_SHARES,
    "suggest_bridge_corrections": SUGGEST_BRIDGE_CORRECTIONS,
    "donation_summary_by_round": DONATION_SUMMARY_BY_ROUND,
    "read_attestation_csv": READ_ATTESTATION_CSV,
}
