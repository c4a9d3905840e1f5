"""DuckDB SQL that states what the payout, donor, fee and outcome queries return."""

from __future__ import annotations

from grantscope.plans.oracle_sql import _ALL, _with
from grantscope.plans.reconciliation_sql import QUADRATIC_MATCH_SHARES

ROUND_MATCHING_PAYOUTS = f"""
WITH shares AS ({QUADRATIC_MATCH_SHARES}),
ranked AS (
  SELECT *, row_number() OVER heaviest AS r, sum(match_weight) OVER (heaviest ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
  FROM shares WHERE match_weight > 0
  WINDOW heaviest AS (PARTITION BY destination_chain, round_id ORDER BY match_weight DESC, recipient_id)),
rates AS (
  SELECT destination_chain, round_id, count(*) AS n, max((100 - 10 * (r - 1)) / rest) FILTER (r <= 11) AS rate FROM ranked GROUP BY ALL)
SELECT destination_chain, round_id, recipient_id,
  CASE WHEN match_weight = 0 THEN 0 WHEN n <= 10 THEN 10 ELSE least(10, rate * match_weight) END::DOUBLE AS payout_eth
FROM shares LEFT JOIN rates USING (destination_chain, round_id)"""

DONOR_GROWTH = _with(*_ALL) + """
, moments AS (
  SELECT destination_chain, round_id, donor, a.time AS t FROM cross_chain JOIN (SELECT uid, min(time) AS time FROM attestations GROUP BY uid) a USING (uid)
  UNION ALL
  SELECT destination_chain, round_id, donor, p.t FROM same_chain s
  JOIN (SELECT chain_id, lower(txhash) AS h, max(unix_timestamp) AS t FROM pool_calls GROUP BY ALL) p ON p.chain_id = s.origin_chain AND p.h = s.tx_hash_origin),
days AS (SELECT DISTINCT destination_chain, round_id, donor, to_timestamp(t)::DATE AS day FROM moments WHERE t IS NOT NULL)
SELECT destination_chain, round_id, day, count(*) AS donors,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM days e WHERE e.destination_chain = d.destination_chain AND e.round_id = d.round_id AND e.donor = d.donor AND e.day < d.day)) AS new_donors,
  (SELECT count(DISTINCT donor) FROM days e WHERE e.destination_chain = d.destination_chain AND e.round_id = d.round_id AND e.day <= d.day) AS donors_so_far
FROM days d GROUP BY ALL"""

DONOR_REACH = _with(*_ALL) + """
SELECT route, destination_chain, round_id, count(DISTINCT donor) AS donors FROM combined GROUP BY CUBE (route, destination_chain, round_id)"""

SIMILAR_DONORS = _with(*_ALL) + """
, gifts AS (SELECT DISTINCT donor, recipient_id FROM combined WHERE donor IS NOT NULL AND recipient_id IS NOT NULL),
sizes AS (SELECT donor, count(*) AS n FROM gifts GROUP BY donor),
pairs AS (SELECT a.donor AS donor_a, b.donor AS donor_b, count(*) AS common_grantees FROM gifts a JOIN gifts b ON a.recipient_id = b.recipient_id AND a.donor < b.donor GROUP BY ALL)
SELECT donor_a, donor_b, common_grantees, common_grantees / (x.n + y.n - common_grantees) AS likeness
FROM pairs JOIN sizes x ON x.donor = donor_a JOIN sizes y ON y.donor = donor_b
WHERE common_grantees >= 3 AND 5 * common_grantees >= x.n + y.n - common_grantees"""

DONATION_FEE_COSTS = _with(*_ALL) + """
, fees AS (
  SELECT 'cross_chain' AS route, chain_id AS origin_chain, lower(txhash) AS h,
    max(CASE WHEN txn_fee_eth IS NOT NULL THEN try_cast(txn_fee_eth AS DOUBLE) ELSE try_cast(txn_fee_wei AS DOUBLE) / 1e18 END) AS fee
  FROM wrapper_txs GROUP BY ALL
  UNION ALL
  SELECT 'same_chain', chain_id, lower(txhash), max(try_cast(txn_fee_eth AS DOUBLE)) FROM pool_calls GROUP BY ALL),
given AS (SELECT route, origin_chain, tx_hash_origin AS h, sum(amount)::DOUBLE / 1e18 AS eth FROM combined WHERE tx_hash_origin IS NOT NULL GROUP BY ALL)
SELECT route, origin_chain, count(*) AS payments, count(fee) AS priced, sum(fee) AS total_fee_eth, median(fee) AS median_fee_eth,
  sum(eth) FILTER (fee IS NOT NULL) AS donated_eth, 100 * sum(fee) / nullif(sum(eth) FILTER (fee IS NOT NULL), 0) AS fee_percent
FROM given LEFT JOIN fees USING (route, origin_chain, h) GROUP BY ALL"""

BRIDGE_DELIVERY_TIMES = _with(*_ALL) + """
, delays AS (
  SELECT origin_chain, destination_chain,
    (SELECT min(time) FROM attestations a WHERE a.uid = c.uid)
    - (SELECT max(unix_timestamp) FROM wrapper_txs t WHERE t.chain_id = c.origin_chain AND lower(t.txhash) = c.tx_hash_origin) AS delay
  FROM cross_chain c WHERE tx_hash_origin IS NOT NULL)
SELECT origin_chain, destination_chain, count(*) AS donations, count(delay) AS timed, median(delay) AS median_seconds,
  quantile_disc(delay, 0.95) AS p95_seconds, max(delay) AS longest_seconds
FROM delays GROUP BY ALL"""

RAW_ROW_OUTCOMES = _with(*_ALL) + """
, a AS (
  SELECT 'attestations' AS source, chain_id, CASE
    WHEN row_number() OVER (PARTITION BY uid) > 1 THEN 'copy'
    WHEN decode_error IS NOT NULL THEN 'undecodable'
    WHEN uid NOT IN (SELECT uid FROM eligible) THEN 'ineligible'
    WHEN uid NOT IN (SELECT uid FROM cross_chain WHERE tx_hash_origin IS NOT NULL) THEN 'no_deposit'
    ELSE 'donation' END AS outcome
  FROM decoded),
t AS (
  SELECT 'wrapper_txs' AS source, w.chain_id, CASE
    WHEN row_number() OVER (PARTITION BY w.chain_id, lower(w.txhash)) > 1 THEN 'copy'
    WHEN d.tx_hash IS NULL THEN 'other_method'
    WHEN d.fill_tx_hash IS NULL OR d.fill_tx_hash NOT IN (SELECT tx_hash FROM ingested WHERE tx_hash IS NOT NULL) THEN 'no_attestation'
    WHEN (w.chain_id, lower(w.txhash)) NOT IN (SELECT (origin_chain, tx_hash_origin) FROM cross_chain WHERE tx_hash_origin IS NOT NULL) THEN 'ineligible'
    ELSE 'donation' END AS outcome
  FROM wrapper_txs w LEFT JOIN corrected d ON d.origin_chain = w.chain_id AND d.tx_hash = lower(w.txhash)),
p AS (
  SELECT 'pool_calls' AS source, r.chain_id, CASE
    WHEN row_number() OVER (PARTITION BY r.chain_id, lower(r.txhash)) > 1 THEN 'copy'
    WHEN r.method IS DISTINCT FROM 'Allocate' THEN 'other_method'
    WHEN r.status = 'Error(0)' THEN 'failed'
    WHEN NOT c.has_log THEN 'no_log'
    WHEN NOT c.decode_ok THEN 'undecodable'
    WHEN NOT EXISTS (SELECT 1 FROM grant_rounds g WHERE g.chain_id = r.chain_id AND g.round_id = c.round_id) THEN 'ineligible'
    ELSE 'donation' END AS outcome
  FROM pool_calls r LEFT JOIN calls c ON c.origin_chain = r.chain_id AND c.tx_hash = lower(r.txhash))
SELECT source, chain_id, outcome, count(*) AS rows FROM (FROM a UNION ALL FROM t UNION ALL FROM p) GROUP BY ALL"""

INSIGHT_ORACLES = {
    "round_matching_payouts": ROUND_MATCHING_PAYOUTS,
    "donor_growth": DONOR_GROWTH,
    "donor_reach": DONOR_REACH,
    "similar_donors": SIMILAR_DONORS,
    "donation_fee_costs": DONATION_FEE_COSTS,
    "bridge_delivery_times": BRIDGE_DELIVERY_TIMES,
    "raw_row_outcomes": RAW_ROW_OUTCOMES,
}
