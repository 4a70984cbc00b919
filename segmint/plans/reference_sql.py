"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a standalone query over the ledger tables registered as views
under their own names (merchant_months, category_groups, segment_assignments,
ledger_deliveries, account_closures).  The test suite runs them in DuckDB and compares the rows
with the Spark jobs.  They are written independently of the Spark code - the
churn family, for example, uses a self-join instead of a window - so that the
two implementations check each other.
"""

# The current ledger: trimmed ids, latest loaded version per customer and month.
CURRENT_LEDGER_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(customer_id) AS customer_id, category_code, period, joined_on, channel, city,
           volume, txn_count, net_mdr, rent, prepay_revenue, total_revenue, prepay_cost,
           equipment_cost, commission_cost, transaction_cost, other_cost, total_cost, margin,
           source_file, source_row, loaded_at,
           row_number() OVER (PARTITION BY trim(customer_id), period
                              ORDER BY loaded_at DESC, source_file DESC, source_row DESC) AS rn
    FROM merchant_months) t
  WHERE rn = 1)"""

# Labels of the run with the latest assigned_at, and the enriched ledger built on them.
ENRICHED_CTE = (
    CURRENT_LEDGER_CTE
    + """,
run AS (
  SELECT run_id FROM segment_assignments GROUP BY run_id
  ORDER BY max(assigned_at) DESC, run_id DESC LIMIT 1),
labels AS (
  SELECT DISTINCT customer_id, segment FROM segment_assignments
  WHERE run_id = (SELECT run_id FROM run)),
e AS (
  SELECT c.customer_id, l.segment, c.period, g.category_group,
         CASE WHEN c.txn_count = 0 THEN 0.0
              WHEN c.txn_count > 0 THEN CAST(c.volume AS DOUBLE) / c.txn_count END AS avg_ticket,
         CASE WHEN c.txn_count > 0 THEN 'Ativo' WHEN c.txn_count = 0 THEN 'Inativo' END AS status,
         c.joined_on, c.channel, c.city, c.volume, c.txn_count, c.net_mdr, c.rent,
         c.prepay_revenue, c.total_revenue, c.prepay_cost, c.equipment_cost, c.commission_cost,
         c.transaction_cost, c.other_cost, c.total_cost, c.margin
  FROM cur c
  JOIN labels l ON l.customer_id = c.customer_id
  JOIN category_groups g ON g.category_code = c.category_code)"""
)

# Sum that is NULL when any summed value is NULL.
def _strict(col: str) -> str:
    return f"CASE WHEN count(*) = count({col}) THEN sum({col}) END"


# Transition counts from month t-1 to t by a self-join (not a window), on a
# group x month grid that skips the first month.
def _transition_sql(
    group_cols, base_status, event_status, base, event, pct, exclude=True, source=None
):
    source = source or ENRICHED_CTE
    ag = ", ".join(f"a.{c}" for c in group_cols)
    using = " AND ".join(f"gr.{c} IS NOT DISTINCT FROM b.{c}" for c in group_cols)
    where = "WHERE gr.segment NOT IN (3, 4)" if exclude else ""
    return f"""
WITH {source},
months AS (SELECT DISTINCT period FROM e),
grid AS (SELECT DISTINCT {", ".join("s." + c for c in group_cols)}, m.period
         FROM e s, months m WHERE m.period > (SELECT min(period) FROM e)),
base AS (
  SELECT {ag}, CAST(a.period + INTERVAL 1 MONTH AS DATE) AS period,
         count(*) AS {base},
         count(*) FILTER (WHERE nx.status = '{event_status}') AS {event}
  FROM e a
  LEFT JOIN e nx ON nx.customer_id = a.customer_id
              AND nx.period = CAST(a.period + INTERVAL 1 MONTH AS DATE)
  WHERE a.status = '{base_status}'
  GROUP BY ALL)
SELECT {", ".join("gr." + c for c in group_cols)}, gr.period,
       CAST(coalesce(b.{base}, 0) AS BIGINT) AS {base},
       CAST(coalesce(b.{event}, 0) AS BIGINT) AS {event},
       CASE WHEN coalesce(b.{base}, 0) = 0 THEN NULL
            ELSE round_even((10000 * b.{event})::DOUBLE / b.{base}, 0) / 100 END AS {pct}
FROM grid gr LEFT JOIN base b ON {using} AND gr.period = b.period
{where}
"""


LEDGER_CURRENT_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT * FROM cur
"""

LEDGER_INGEST_SQL = """
WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) AS rn
    FROM merchant_months) t WHERE rn = 1)
SELECT source_file, source_row, trim(customer_id) AS customer_id, period, loaded_at,
       CASE WHEN txn_count IS NULL THEN 'txn_count_missing'
            WHEN txn_count < 0 THEN 'txn_count_negative'
            WHEN volume IS NULL OR net_mdr IS NULL OR rent IS NULL OR prepay_revenue IS NULL
              OR total_revenue IS NULL OR prepay_cost IS NULL OR equipment_cost IS NULL
              OR commission_cost IS NULL OR transaction_cost IS NULL OR other_cost IS NULL
              OR total_cost IS NULL OR margin IS NULL THEN 'measure_missing'
            WHEN total_revenue <> net_mdr + rent + prepay_revenue THEN 'revenue_mismatch'
            WHEN total_cost <> prepay_cost + equipment_cost + commission_cost
                               + transaction_cost + other_cost THEN 'cost_mismatch'
       END AS problem
FROM rows
"""

LEDGER_PERIOD_RESTATE_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT customer_id, period, source_file, source_row, loaded_at, margin
FROM cur WHERE period = (SELECT max(period) FROM merchant_months)
"""

DUPLICATE_VERSIONS_REPORT_SQL = """
SELECT trim(customer_id) AS customer_id, period,
       count(*) AS copies,
       count(DISTINCT (source_file, source_row)) AS versions,
       count(DISTINCT (volume, txn_count, net_mdr, rent, prepay_revenue, total_revenue,
                       prepay_cost, equipment_cost, commission_cost, transaction_cost,
                       other_cost, total_cost, margin)) > 1 AS conflicting,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM merchant_months
GROUP BY ALL
HAVING count(*) > 1
"""

DELIVERY_RECONCILIATION_SQL = """
WITH manifest AS (
  SELECT source_file, declared_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC) AS rn
    FROM ledger_deliveries) t WHERE rn = 1),
loaded AS (
  SELECT source_file, count(DISTINCT source_row) AS loaded_rows
  FROM merchant_months GROUP BY source_file)
SELECT coalesce(m.source_file, l.source_file) AS source_file,
       m.declared_rows,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows,
       CASE WHEN m.source_file IS NULL THEN 'unlisted_file'
            WHEN coalesce(l.loaded_rows, 0) = 0 THEN 'missing_file'
            WHEN m.declared_rows <> coalesce(l.loaded_rows, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM manifest m FULL OUTER JOIN loaded l ON l.source_file = m.source_file
"""

LATE_DELIVERY_REPORT_SQL = """
WITH rows AS (
  SELECT DISTINCT source_file, source_row, period, loaded_at FROM merchant_months),
d AS (
  SELECT period,
         CAST(floor((epoch_us(loaded_at)
                     - CAST(date_diff('day', DATE '1970-01-01',
                                      CAST(period + INTERVAL 1 MONTH AS DATE)) AS BIGINT)
                       * 86400000000) / 86400000000.0) AS BIGINT) AS delay_days
  FROM rows)
SELECT period, count(*) AS row_count, count(*) FILTER (WHERE delay_days > 35) AS late_rows,
       max(delay_days) AS max_delay_days
FROM d GROUP BY period
"""

UNKNOWN_CATEGORY_ROWS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT category_code, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       {_strict("margin")} AS margin
FROM cur
WHERE category_code IS NULL
   OR category_code NOT IN (SELECT category_code FROM category_groups)
GROUP BY category_code
"""

RUN_LABELS_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT trim(customer_id) AS customer_id FROM merchant_months),
per_run AS (
  SELECT run_id, max(assigned_at) AS assigned_at, count(*) AS n_rows,
         count(DISTINCT (customer_id, segment)) AS labels,
         CAST(count(DISTINCT segment) AS INTEGER) AS k,
         min(segment) AS lo, max(segment) AS hi
  FROM segment_assignments GROUP BY run_id),
run_ids AS (SELECT DISTINCT run_id, customer_id FROM segment_assignments),
known AS (
  SELECT r.run_id,
         count(*) FILTER (WHERE i.customer_id IS NOT NULL) AS known,
         count(*) FILTER (WHERE i.customer_id IS NULL) AS unknown
  FROM run_ids r LEFT JOIN ids i ON i.customer_id = r.customer_id GROUP BY r.run_id)
SELECT p.run_id, p.assigned_at, p.labels, p.n_rows - p.labels AS repeats,
       CAST(k.unknown AS BIGINT) AS unknown_customers,
       CAST((SELECT count(*) FROM ids) - k.known AS BIGINT) AS unlabelled_customers,
       p.k, NOT (p.lo = 1 AND p.hi = p.k) AS gaps
FROM per_run p JOIN known k USING (run_id)
"""

SEGMENT_RUN_MIGRATION_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY max(assigned_at) DESC, run_id DESC) AS r
  FROM segment_assignments GROUP BY run_id),
a AS (SELECT DISTINCT customer_id, segment FROM segment_assignments
      WHERE run_id = (SELECT run_id FROM runs WHERE r = 2)),
b AS (SELECT DISTINCT customer_id, segment FROM segment_assignments
      WHERE run_id = (SELECT run_id FROM runs WHERE r = 1)),
cells AS (
  SELECT a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
  FROM a JOIN b USING (customer_id) GROUP BY ALL)
SELECT from_segment, to_segment, customers,
       100.0 * customers / sum(customers) OVER (PARTITION BY from_segment) AS pct,
       from_segment = to_segment AS stayed
FROM cells
"""

ENRICH_LEDGER_SQL = f"""
WITH {ENRICHED_CTE}
SELECT * FROM e
"""

CUSTOMER_TOTALS_SQL = f"""
WITH {CURRENT_LEDGER_CTE}
SELECT customer_id,
       {_strict("volume")} AS sum_volume, {_strict("txn_count")} AS sum_txn_count,
       {_strict("net_mdr")} AS sum_net_mdr, {_strict("rent")} AS sum_rent,
       {_strict("prepay_revenue")} AS sum_prepay_revenue,
       {_strict("total_revenue")} AS sum_total_revenue,
       {_strict("prepay_cost")} AS sum_prepay_cost,
       {_strict("equipment_cost")} AS sum_equipment_cost,
       {_strict("commission_cost")} AS sum_commission_cost,
       {_strict("transaction_cost")} AS sum_transaction_cost,
       {_strict("other_cost")} AS sum_other_cost, {_strict("total_cost")} AS sum_total_cost,
       {_strict("margin")} AS sum_margin, count(*) AS months
FROM cur GROUP BY customer_id
"""

_TOTALS = [
    "volume", "txn_count", "net_mdr", "rent", "prepay_revenue", "total_revenue", "prepay_cost",
    "equipment_cost", "commission_cost", "transaction_cost", "other_cost", "total_cost", "margin",
]


def _z(m: str) -> str:
    x = f"CAST(sum_{m} AS DOUBLE)"
    return (
        f"CASE WHEN coalesce(stddev_samp({x}) OVER (), 0) = 0 THEN 0.0 "
        f"ELSE ({x} - avg({x}) OVER ()) / stddev_samp({x}) OVER () END AS z_{m}"
    )


STANDARDIZED_FEATURES_SQL = (
    "WITH totals AS ("
    + CUSTOMER_TOTALS_SQL
    + "), complete AS (SELECT * FROM totals WHERE "
    + " AND ".join(f"sum_{m} IS NOT NULL" for m in _TOTALS)
    + ")\nSELECT customer_id, "
    + ", ".join(_z(m) for m in _TOTALS)
    + " FROM complete"
)

PROFILE_NUMERIC_SQL = (
    "WITH totals AS ("
    + CUSTOMER_TOTALS_SQL
    + "), long AS ("
    + " UNION ALL ".join(
        f"SELECT 'sum_{m}' AS \"column\", CAST(sum_{m} AS DOUBLE) AS v FROM totals" for m in _TOTALS
    )
    + """)
SELECT "column", min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
       count(*) - count(v) AS missing
FROM long GROUP BY "column"
"""
)

SEGMENT_SIZES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT segment, count(DISTINCT customer_id) AS customers FROM e GROUP BY segment
"""

_CELLS = f"""
cells AS (
  SELECT segment, period, {_strict("total_revenue")} AS total_revenue,
         {_strict("total_cost")} AS total_cost, {_strict("margin")} AS margin
  FROM e GROUP BY segment, period),
long AS (
  SELECT segment, period, 'total_revenue' AS metric, total_revenue AS value FROM cells
  UNION ALL SELECT segment, period, 'total_cost', total_cost FROM cells
  UNION ALL SELECT segment, period, 'margin', margin FROM cells)"""

MONTHLY_FINANCIALS_SQL = f"""
WITH {ENRICHED_CTE}, {_CELLS}
SELECT segment, period, metric, value FROM long WHERE segment NOT IN (3, 4)
"""

MONTHLY_FINANCIAL_SHARES_SQL = f"""
WITH {ENRICHED_CTE}, {_CELLS},
totals AS (
  SELECT metric, CASE WHEN count(*) = count(value) THEN sum(value) END AS total
  FROM long GROUP BY metric)
SELECT l.segment, l.period, l.metric,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(l.value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM long l JOIN totals t USING (metric)
WHERE l.segment NOT IN (3, 4)
"""

SEGMENT_FINANCIAL_SHARES_SQL = f"""
WITH {ENRICHED_CTE},
cells AS (
  SELECT segment, {_strict("total_revenue")} AS total_revenue,
         {_strict("total_cost")} AS total_cost, {_strict("margin")} AS margin
  FROM e GROUP BY segment),
long AS (
  SELECT segment, 'total_revenue' AS metric, total_revenue AS value FROM cells
  UNION ALL SELECT segment, 'total_cost', total_cost FROM cells
  UNION ALL SELECT segment, 'margin', margin FROM cells),
totals AS (
  SELECT 'total_revenue' AS metric, {_strict("total_revenue")} AS total FROM e
  UNION ALL SELECT 'total_cost', {_strict("total_cost")} FROM e
  UNION ALL SELECT 'margin', {_strict("margin")} FROM e)
SELECT l.segment, l.metric,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL
            ELSE 100.0 * CAST(l.value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS pct
FROM long l JOIN totals t USING (metric)
WHERE l.segment NOT IN (3, 4)
"""

SEGMENT_CATEGORY_FINANCIALS_SQL = f"""
WITH {ENRICHED_CTE},
cells AS (
  SELECT segment, category_group, {_strict("total_revenue")} AS total_revenue,
         {_strict("total_cost")} AS total_cost, {_strict("margin")} AS margin
  FROM e GROUP BY segment, category_group),
seg AS (
  SELECT segment, {_strict("total_revenue")} AS total_revenue,
         {_strict("total_cost")} AS total_cost, {_strict("margin")} AS margin
  FROM e GROUP BY segment),
long AS (
  SELECT c.segment, c.category_group, 'total_revenue' AS metric, c.total_revenue AS value,
         s.total_revenue AS total FROM cells c JOIN seg s USING (segment)
  UNION ALL SELECT c.segment, c.category_group, 'total_cost', c.total_cost, s.total_cost
         FROM cells c JOIN seg s USING (segment)
  UNION ALL SELECT c.segment, c.category_group, 'margin', c.margin, s.margin
         FROM cells c JOIN seg s USING (segment))
SELECT segment, category_group, metric, value,
       CASE WHEN total IS NULL OR total = 0 THEN NULL
            ELSE 100.0 * CAST(value AS DOUBLE) / CAST(total AS DOUBLE) END AS pct
FROM long WHERE segment NOT IN (3, 4)
"""

FINANCIALS_ROLLUP_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CASE grouping(segment, period) WHEN 0 THEN 'cell' WHEN 1 THEN 'segment'
            WHEN 2 THEN 'period' ELSE 'total' END AS grain,
       segment, period,
       {_strict("total_revenue")} AS total_revenue, {_strict("total_cost")} AS total_cost,
       {_strict("margin")} AS margin
FROM e GROUP BY CUBE (segment, period)
"""

MONTHLY_CHURN_SQL = _transition_sql(
    ["segment"], "Ativo", "Inativo", "active_base", "churned", "churn_pct"
)

REACTIVATIONS_SQL = _transition_sql(
    ["segment"], "Inativo", "Ativo", "inactive_base", "reactivated", "pct"
)

CHANNEL_CHURN_SQL = _transition_sql(
    ["segment", "channel"], "Ativo", "Inativo", "active_base", "churned", "churn_pct"
)

# Cohort = month of the customer's earliest sign-up date in the enriched ledger.
COHORT_CHURN_SQL = _transition_sql(
    ["cohort"],
    "Ativo",
    "Inativo",
    "active_base",
    "churned",
    "churn_pct",
    exclude=False,
    source=ENRICHED_CTE.replace("\ne AS (", "\ne0 AS (")
    + """,
e AS (
  SELECT e0.*,
         CAST(date_trunc('month', min(joined_on) OVER (PARTITION BY customer_id)) AS DATE)
           AS cohort
  FROM e0)""",
)

# Band 1..4 of an active customer's ticket by the exact quartiles of its
# segment and month; churn counted per (segment, band of the earlier month).
CHURN_BY_TICKET_BAND_SQL = "SELECT * FROM (" + _transition_sql(
    ["segment", "band"],
    "Ativo",
    "Inativo",
    "active_base",
    "churned",
    "churn_pct",
    source=ENRICHED_CTE.replace("\ne AS (", "\ne0 AS (")
    + """,
q AS (
  SELECT segment, period, quantile_cont(avg_ticket, 0.25) AS q1,
         quantile_cont(avg_ticket, 0.5) AS med, quantile_cont(avg_ticket, 0.75) AS q3
  FROM e0 WHERE status = 'Ativo' AND avg_ticket IS NOT NULL GROUP BY segment, period),
e AS (
  SELECT e0.*,
         CASE WHEN e0.status = 'Ativo' AND e0.avg_ticket IS NOT NULL THEN
           CASE WHEN e0.avg_ticket <= q.q1 THEN 1 WHEN e0.avg_ticket <= q.med THEN 2
                WHEN e0.avg_ticket <= q.q3 THEN 3 ELSE 4 END END AS band
  FROM e0 LEFT JOIN q ON q.segment = e0.segment AND q.period = e0.period)""",
) + ") WHERE band IS NOT NULL"

_CHURN_ROWS = _transition_sql(
    ["segment"], "Ativo", "Inativo", "active_base", "churned", "churn_pct", exclude=False
)

MEAN_LIFETIME_SQL = f"""
WITH churn AS ({_CHURN_ROWS})
SELECT segment,
       avg(round_even((100 * active_base)::DOUBLE / churned, 0) / 100) AS lifetime_months
FROM churn WHERE churned > 0 AND segment NOT IN (3, 4)
GROUP BY segment
"""

_PROFIT = f"""
profit AS (
  SELECT segment, period, count(*) AS active, {_strict("margin")} AS profit,
         CAST({_strict("margin")} AS DOUBLE) / count(*) AS avg_profit
  FROM e WHERE status = 'Ativo' GROUP BY segment, period)"""

MONTHLY_PROFIT_PER_ACTIVE_SQL = f"""
WITH {ENRICHED_CTE}, {_PROFIT}
SELECT * FROM profit WHERE segment NOT IN (3, 4)
"""

MEAN_PROFIT_PER_ACTIVE_SQL = f"""
WITH {ENRICHED_CTE}, {_PROFIT}
SELECT segment, CASE WHEN count(*) = count(avg_profit) THEN avg(avg_profit) END AS avg_profit
FROM profit WHERE segment NOT IN (3, 4) GROUP BY segment
"""

CUSTOMER_VALUE_BY_SEGMENT_SQL = f"""
WITH life AS ({MEAN_LIFETIME_SQL}), prof AS ({MEAN_PROFIT_PER_ACTIVE_SQL})
SELECT segment, lifetime_months, avg_profit, avg_profit * lifetime_months AS value
FROM life JOIN prof USING (segment)
"""

SEGMENT_PROFITABILITY_SUMMARY_SQL = f"""
WITH sizes AS ({SEGMENT_SIZES_SQL}),
shares AS ({SEGMENT_FINANCIAL_SHARES_SQL.replace("WHERE l.segment NOT IN (3, 4)", "")}),
churn AS ({_CHURN_ROWS}),
prof AS ({MEAN_PROFIT_PER_ACTIVE_SQL.replace("WHERE segment NOT IN (3, 4) GROUP BY", "GROUP BY")})
SELECT s.segment, s.customers,
       (SELECT pct FROM shares x WHERE x.segment = s.segment AND x.metric = 'total_revenue')
         AS revenue_pct,
       (SELECT pct FROM shares x WHERE x.segment = s.segment AND x.metric = 'margin')
         AS margin_pct,
       (SELECT avg(churn_pct) FROM churn c WHERE c.segment = s.segment) AS mean_churn_pct,
       (SELECT avg_profit FROM prof p WHERE p.segment = s.segment) AS avg_profit
FROM sizes s WHERE s.segment NOT IN (3, 4)
"""


def _mix_sql(attr: str, min_pct: str, nulls: str) -> str:
    return f"""
WITH {ENRICHED_CTE},
units AS (SELECT DISTINCT customer_id, segment, {attr} FROM e),
counts AS (SELECT segment, {attr}, count(*) AS customers FROM units GROUP BY ALL),
pcts AS (
  SELECT segment, {attr}, customers,
         CAST(sum(customers) OVER (PARTITION BY segment) AS BIGINT) AS segment_total,
         100.0 * customers / sum(customers) OVER (PARTITION BY segment) AS pct
  FROM counts)
SELECT segment, {attr}, customers, segment_total, pct,
       CAST(row_number() OVER (ORDER BY pct DESC, segment, {attr} {nulls}) AS INTEGER)
         AS position
FROM pcts WHERE segment NOT IN (3, 4) {min_pct}
"""


CATEGORY_MIX_SQL = _mix_sql("category_group", "AND pct >= 5", "NULLS LAST")
CHANNEL_MIX_SQL = _mix_sql("channel", "", "NULLS FIRST")

CITY_MIX_SQL = f"""
WITH {ENRICHED_CTE},
keyed AS (
  SELECT customer_id, segment,
         nullif(lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))), '') AS city_key
  FROM e),
units AS (SELECT DISTINCT customer_id, segment, city_key FROM keyed),
counts AS (SELECT segment, city_key, count(*) AS customers FROM units GROUP BY ALL),
pcts AS (
  SELECT segment, city_key, customers,
         CAST(sum(customers) OVER (PARTITION BY segment) AS BIGINT) AS segment_total,
         100.0 * customers / sum(customers) OVER (PARTITION BY segment) AS pct
  FROM counts)
SELECT * FROM pcts WHERE segment NOT IN (3, 4) AND pct >= 1
"""

TOP_CATEGORIES_PER_SEGMENT_SQL = f"""
WITH {ENRICHED_CTE},
units AS (SELECT DISTINCT customer_id, segment, category_group FROM e),
counts AS (SELECT segment, category_group, count(*) AS customers FROM units GROUP BY ALL),
ranked AS (
  SELECT segment,
         CAST(row_number() OVER (PARTITION BY segment
                                 ORDER BY customers DESC, category_group) AS INTEGER)
           AS position,
         category_group, customers,
         100.0 * customers / sum(customers) OVER (PARTITION BY segment) AS pct
  FROM counts)
SELECT * FROM ranked WHERE position <= 3 AND segment NOT IN (3, 4)
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT a.customer_id, a.segment, a.period, a.status,
       CAST(a.period + INTERVAL 1 MONTH AS DATE) AS next_period,
       b.status AS next_status,
       coalesce(a.status, 'NA') || coalesce(b.status, 'NA') AS transition
FROM e a
LEFT JOIN e b ON b.customer_id = a.customer_id
             AND b.period = CAST(a.period + INTERVAL 1 MONTH AS DATE)
WHERE a.period <> (SELECT max(period) FROM e)
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT segment, period, count(*) AS customers,
       count(*) FILTER (WHERE status = 'Ativo') AS active,
       count(*) FILTER (WHERE status = 'Inativo') AS inactive,
       count(*) FILTER (WHERE status IS NULL) AS unknown
FROM e WHERE segment NOT IN (3, 4) GROUP BY segment, period
"""

TICKET_PROFILE_BY_SEGMENT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT segment, period, count(*) AS row_count, min(avg_ticket) AS min,
       quantile_cont(avg_ticket, 0.25) AS q1, quantile_cont(avg_ticket, 0.5) AS median,
       avg(avg_ticket) AS mean, quantile_cont(avg_ticket, 0.75) AS q3, max(avg_ticket) AS max
FROM e WHERE status = 'Ativo' AND avg_ticket IS NOT NULL AND segment NOT IN (3, 4)
GROUP BY segment, period
"""

PROFILE_TABLE_SQL = """
WITH long AS (
  SELECT 'category_code' AS "column", CAST(category_code AS DOUBLE) AS v FROM merchant_months
  UNION ALL SELECT 'period', CAST(date_diff('day', DATE '1970-01-01', period) AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'joined_on', CAST(date_diff('day', DATE '1970-01-01', joined_on) AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'volume', CAST(volume AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'txn_count', CAST(txn_count AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'net_mdr', CAST(net_mdr AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'rent', CAST(rent AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'prepay_revenue', CAST(prepay_revenue AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'total_revenue', CAST(total_revenue AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'prepay_cost', CAST(prepay_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'equipment_cost', CAST(equipment_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'commission_cost', CAST(commission_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'transaction_cost', CAST(transaction_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'other_cost', CAST(other_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'total_cost', CAST(total_cost AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'margin', CAST(margin AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'source_row', CAST(source_row AS DOUBLE) FROM merchant_months
  UNION ALL SELECT 'loaded_at', CAST(epoch_us(loaded_at) AS DOUBLE) FROM merchant_months),
stats AS (
  SELECT "column", count(*) - count(v) AS missing, min(v) AS min,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean,
         quantile_cont(v, 0.75) AS q3, max(v) AS max
  FROM long GROUP BY "column"),
text AS (
  SELECT 'customer_id' AS "column", count(*) - count(customer_id) AS missing FROM merchant_months
  UNION ALL SELECT 'channel', count(*) - count(channel) FROM merchant_months
  UNION ALL SELECT 'city', count(*) - count(city) FROM merchant_months
  UNION ALL SELECT 'source_file', count(*) - count(source_file) FROM merchant_months)
SELECT "column",
       CASE WHEN "column" IN ('period', 'joined_on', 'loaded_at') THEN 'date' ELSE 'numeric' END
         AS kind,
       (SELECT count(*) FROM merchant_months) AS row_count, missing,
       min, q1, median, mean, q3, max
FROM stats
UNION ALL
SELECT "column", 'text', (SELECT count(*) FROM merchant_months), missing,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM text
"""

# Every pair of an active month and the next one, with later active months looked up by subquery.
CLOSURE_CHURN_SQL = f"""
WITH {ENRICHED_CTE},
grid AS (
  SELECT segment, period FROM (SELECT DISTINCT segment FROM e), (SELECT DISTINCT period FROM e)
  WHERE period > (SELECT min(period) FROM e)),
base AS (
  SELECT a.segment, CAST(a.period + INTERVAL 1 MONTH AS DATE) AS period, a.customer_id,
         coalesce(b.status = 'Inativo', false) AS churned,
         EXISTS (SELECT 1 FROM e l WHERE l.customer_id = a.customer_id AND l.status = 'Ativo'
                 AND l.period > a.period) AS again,
         a.customer_id IN (SELECT customer_id FROM account_closures) AS closed
  FROM e a LEFT JOIN e b
    ON b.customer_id = a.customer_id AND b.period = CAST(a.period + INTERVAL 1 MONTH AS DATE)
  WHERE a.status = 'Ativo'),
counts AS (
  SELECT g.segment, g.period, count(b.customer_id) AS active_base,
         count(*) FILTER (WHERE b.churned) AS churned,
         count(*) FILTER (WHERE b.churned AND b.again) AS returned,
         count(*) FILTER (WHERE NOT b.again AND b.closed) AS closed,
         count(*) FILTER (WHERE NOT b.again AND NOT b.closed) AS unresolved
  FROM grid g LEFT JOIN base b USING (segment, period) GROUP BY g.segment, g.period)
SELECT *, round_even(CASE WHEN active_base > 0 THEN 10000.0::DOUBLE * closed / active_base END, 0) / 100 AS closed_pct
FROM counts
"""

# Customers joined to every age, instead of counted spans.
CUSTOMER_SURVIVAL_SQL = f"""
WITH {ENRICHED_CTE},
final AS (SELECT max(period) AS month FROM e),
lives AS (
  SELECT customer_id, segment, min(joined_on) AS joined, min(period) AS first FROM e
  GROUP BY customer_id, segment HAVING min(joined_on) IS NOT NULL),
spans AS (
  SELECT segment, greatest(date_diff('month', joined, first), 0) AS start,
         date_diff('month', joined, CASE WHEN closed_on < month + INTERVAL 1 MONTH THEN closed_on ELSE month END) AS "end",
         coalesce(closed_on < month + INTERVAL 1 MONTH, false) AS closed
  FROM lives LEFT JOIN account_closures USING (customer_id), final),
ages AS (
  SELECT segment, CAST(age AS INTEGER) AS age_months, count(*) AS at_risk,
         count(*) FILTER (WHERE closed AND age = "end") AS closed
  FROM spans JOIN range(2000) r(age) ON age BETWEEN start AND "end"
  GROUP BY segment, age)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY segment ORDER BY age_months) AS survival
FROM ages
"""

# Every state is resolved from all rows loaded by then.
MONTH_CLOSE_HISTORY_SQL = """
WITH raw AS (
  SELECT *, trim(customer_id) AS customer, CAST(date_trunc('month', loaded_at) AS DATE) AS loaded
  FROM merchant_months),
moments AS (SELECT DISTINCT period, loaded AS known_month FROM raw),
states AS (
  SELECT r.period, m.known_month, r.customer, r.margin, r.source_file, r.source_row
  FROM moments m JOIN raw r ON r.period = m.period AND r.loaded <= m.known_month
  QUALIFY row_number() OVER (PARTITION BY r.period, m.known_month, r.customer
                             ORDER BY r.loaded_at DESC, r.source_file DESC, r.source_row DESC) = 1),
previous AS (
  SELECT *, lag(known_month) OVER (PARTITION BY period ORDER BY known_month) AS month_before,
         max(known_month) OVER (PARTITION BY period) AS last_month
  FROM moments),
total AS (SELECT period, known_month, count(*) AS customers FROM states GROUP BY period, known_month)
SELECT p.period, p.known_month, count(*) AS customers, sum(s.margin) AS margin,
       count(*) FILTER (WHERE b.customer IS NULL OR (b.source_file, b.source_row) <> (s.source_file, s.source_row)) AS changed,
       any_value(t.customers) - count(*) FILTER (WHERE (f.source_file, f.source_row) = (s.source_file, s.source_row)) AS unsettled
FROM previous p
JOIN states s ON s.period = p.period AND s.known_month = p.known_month
LEFT JOIN states b ON b.period = p.period AND b.known_month = p.month_before AND b.customer = s.customer
JOIN states f ON f.period = p.period AND f.known_month = p.last_month AND f.customer = s.customer
JOIN total t ON t.period = p.period AND t.known_month = p.last_month
GROUP BY p.period, p.known_month
"""
