"""Reference SQL for the named warehouse queries, as plain single-node SQL.

Each constant states what one query of :mod:`dimsmith.plans.warehouse` returns,
written the simple way (windows, ``NOT EXISTS``, correlated lookups) over the
tables ``customer_snapshot``, ``customer_cdc``, ``customer_history`` and
``cdc_files``.  The tests run them in DuckDB and compare the results with the
Spark jobs.  They are specifications, not the way the jobs compute.
"""

from __future__ import annotations

ATTRS = ("name", "email", "city")


def _differs(a: str, b: str) -> str:
    return "(" + " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in ATTRS) + ")"


def _equal(a: str, b: str) -> str:
    return "(" + " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in ATTRS) + ")"


def stage_of(feed: str) -> str:
    """Latest change per customer (NULL keys as one group) of a feed relation."""
    return f"""SELECT customer_id, name, email, city, op, change_ts, created_at, updated_at
FROM {feed}
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY change_ts DESC NULLS LAST, change_seq DESC NULLS LAST, source_file DESC NULLS LAST) = 1"""


SEED_TYPE1 = "SELECT customer_id, name, email, city, created_at, updated_at FROM customer_snapshot"

SEED_TYPE2 = """SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS surrogate_id,
    customer_id, name, email, city, created_at AS effective_from,
    CAST(NULL AS TIMESTAMP) AS effective_to, TRUE AS is_current, created_at, updated_at
FROM customer_snapshot"""


def type1_apply(target: str, stage: str) -> str:
    """Type 1 table after applying one stage to a target."""
    return f"""SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
    CASE WHEN s.op IS NOT NULL THEN s.name ELSE t.name END AS name,
    CASE WHEN s.op IS NOT NULL THEN s.email ELSE t.email END AS email,
    CASE WHEN s.op IS NOT NULL THEN s.city ELSE t.city END AS city,
    CASE WHEN t.customer_id IS NOT NULL THEN t.created_at ELSE s.created_at END AS created_at,
    CASE WHEN s.op IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at
FROM {target} t
FULL OUTER JOIN (SELECT * FROM {stage} WHERE op IN ('I', 'U', 'D')) s ON t.customer_id = s.customer_id
WHERE s.op IS NULL OR s.op <> 'D'"""


def type2_close(target: str, stage: str, rule: str) -> str:
    """Every target row after closing the open versions that ``rule`` selects."""
    return f"""SELECT t.surrogate_id, t.customer_id, t.name, t.email, t.city, t.effective_from,
    CASE WHEN s.customer_id IS NOT NULL THEN s.change_ts ELSE t.effective_to END AS effective_to,
    CASE WHEN s.customer_id IS NOT NULL THEN FALSE ELSE t.is_current END AS is_current,
    t.created_at,
    CASE WHEN s.customer_id IS NOT NULL THEN s.change_ts ELSE t.updated_at END AS updated_at
FROM {target} t LEFT JOIN {stage} s
  ON t.is_current AND t.customer_id = s.customer_id AND ({rule})"""


CLOSE_CHANGED = f"s.op = 'U' AND {_differs('t', 's')}"
CLOSE_DELETED = "s.op = 'D'"


def type2_updates_opening(target: str, stage: str) -> str:
    return f"""SELECT * FROM {stage} s WHERE op = 'U' AND NOT EXISTS (
    SELECT 1 FROM {target} t WHERE t.is_current AND t.customer_id = s.customer_id AND {_equal('t', 's')})"""


def type2_new_versions(target: str, stage: str, which: str = "both") -> str:
    """Opened versions with ids after the target's largest: U first, then I, by key."""
    parts = []
    if which in ("both", "U"):
        parts.append(f"SELECT 0 AS grp, 'U' AS opened_by, * FROM ({type2_updates_opening(target, stage)})")
    if which in ("both", "I"):
        parts.append(f"SELECT 1 AS grp, 'I' AS opened_by, * FROM {stage} WHERE op = 'I'")
    offset = f"(SELECT coalesce(max(surrogate_id), 0) FROM {target})"
    if which == "I":
        offset += f" + (SELECT count(*) FROM ({type2_updates_opening(target, stage)}))"
    return f"""SELECT CAST({offset} + row_number() OVER (ORDER BY grp, customer_id NULLS LAST) AS BIGINT) AS surrogate_id,
    customer_id, name, email, city, change_ts AS effective_from, CAST(NULL AS TIMESTAMP) AS effective_to,
    TRUE AS is_current, created_at, updated_at, opened_by
FROM ({" UNION ALL ".join(parts)}) o"""


V2 = "surrogate_id, customer_id, name, email, city, effective_from, effective_to, is_current, created_at, updated_at"


def type2_apply(target: str, stage: str) -> str:
    """Type 2 table after applying one stage to a target."""
    return f"""{type2_close(target, stage, f"s.op = 'D' OR ({CLOSE_CHANGED})")}
UNION ALL
SELECT {V2} FROM ({type2_new_versions(target, stage)})"""


def _with(*ctes: tuple[str, str], body: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes) + "\n" + body


STAGE = ("stage", stage_of("customer_cdc"))
SEED1 = ("seed1", SEED_TYPE1)
SEED2 = ("seed2", SEED_TYPE2)
HIST = ("hist", "SELECT * FROM customer_history")
CUTOFF = "customers_cdc_20240215"
PART_STAGE = ("part_stage", stage_of(f"(SELECT * FROM customer_cdc WHERE source_file < '{CUTOFF}')"))

STAGE_CHANGES = stage_of("customer_cdc")
LATEST_PER_KEY = """SELECT * FROM customer_cdc
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY change_ts DESC NULLS LAST, change_seq DESC NULLS LAST, source_file DESC NULLS LAST) = 1"""
RANK_CHANGES = """SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
    ORDER BY change_ts DESC NULLS LAST, change_seq DESC NULLS LAST, source_file DESC NULLS LAST) AS INTEGER) AS rn
FROM customer_cdc"""
SORT_CHANGES = STAGE_CHANGES + "\nORDER BY change_ts ASC NULLS LAST"

SCD1_APPLY = _with(STAGE, SEED1, body=type1_apply("seed1", "stage"))
SCD1_RERUN = _with(STAGE, SEED1, ("r1", type1_apply("seed1", "stage")), body=type1_apply("r1", "stage"))
SCD1_RESTART = _with(STAGE, PART_STAGE, SEED1, ("r1", type1_apply("seed1", "part_stage")), body=type1_apply("r1", "stage"))
SCD2_APPLY = _with(STAGE, SEED2, body=type2_apply("seed2", "stage"))
SCD2_TO_HISTORY = _with(STAGE, HIST, body=type2_apply("hist", "stage"))
SCD2_RERUN = _with(STAGE, SEED2, ("r1", type2_apply("seed2", "stage")), body=type2_apply("r1", "stage"))
SCD2_RESTART = _with(STAGE, PART_STAGE, SEED2, ("r1", type2_apply("seed2", "part_stage")), body=type2_apply("r1", "stage"))

SCD1_DELETE = _with(STAGE, body="""SELECT * FROM customer_snapshot t
WHERE NOT EXISTS (SELECT 1 FROM stage s WHERE s.op = 'D' AND s.customer_id = t.customer_id)""")
SEMI_JOIN_DELETES = _with(STAGE, body="""SELECT * FROM customer_snapshot t
WHERE t.customer_id IN (SELECT customer_id FROM stage WHERE op = 'D')""")
SCD1_UPSERT = _with(STAGE, SEED1, ("ups", "SELECT * FROM stage WHERE op IN ('I', 'U')"), body=type1_apply("seed1", "ups"))
MERGE_MATCH = _with(STAGE, body="""SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
    t.customer_id IS NOT NULL AS in_target, s.op IS NOT NULL AS in_changes
FROM customer_snapshot t FULL OUTER JOIN (SELECT * FROM stage WHERE op IN ('I', 'U')) s
  ON t.customer_id = s.customer_id""")

DETECT_CHANGES = _with(STAGE, body=f"""SELECT t.surrogate_id, t.customer_id, {_differs('t', 's')} AS differs
FROM customer_history t JOIN stage s ON t.customer_id = s.customer_id
WHERE t.is_current AND s.op = 'U'""")
JOIN_CHANGED_VERSIONS = _with(STAGE, body=f"""SELECT t.surrogate_id, t.customer_id, s.change_ts
FROM customer_history t JOIN stage s ON t.customer_id = s.customer_id
WHERE t.is_current AND s.op = 'U' AND {_differs('t', 's')}""")
JOIN_DELETED_VERSIONS = _with(STAGE, body="""SELECT t.surrogate_id, t.customer_id, s.change_ts
FROM customer_history t JOIN stage s ON t.customer_id = s.customer_id
WHERE t.is_current AND s.op = 'D'""")
ANTI_JOIN_CURRENT = _with(STAGE, body="""SELECT * FROM stage s WHERE s.op = 'U' AND NOT EXISTS (
    SELECT 1 FROM customer_history t WHERE t.is_current AND t.customer_id = s.customer_id)""")
SCD2_CLOSE_CHANGED = _with(STAGE, body=type2_close("customer_history", "stage", CLOSE_CHANGED))
SCD2_CLOSE_DELETED = _with(STAGE, body=type2_close("customer_history", "stage", CLOSE_DELETED))
SCD2_OPEN_UPDATED = _with(STAGE, HIST, body=f"SELECT {V2} FROM ({type2_new_versions('hist', 'stage', 'U')})")
SCD2_OPEN_INSERTED = _with(STAGE, HIST, body=f"SELECT {V2} FROM ({type2_new_versions('hist', 'stage', 'I')})")
SURROGATE_KEYS = _with(STAGE, HIST, body=f"""SELECT customer_id, opened_by AS op, surrogate_id
FROM ({type2_new_versions('hist', 'stage')})""")

SCD2_CURRENT = "SELECT * FROM customer_history WHERE is_current"
COUNT_CURRENT = "SELECT count(*) AS n_current FROM customer_history WHERE is_current"
SORT_HISTORY = "SELECT * FROM customer_history ORDER BY customer_id ASC NULLS LAST, effective_from ASC NULLS LAST"
SORT_BY_KEY = SCD1_APPLY + "\nORDER BY customer_id ASC NULLS LAST"
KEY_VIOLATIONS = """SELECT customer_id, count(*) AS n_open FROM customer_history WHERE is_current
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1"""
KEY_VIOLATIONS_AFTER_APPLY = _with(STAGE, SEED2, ("r", type2_apply("seed2", "stage")), body="""SELECT customer_id, count(*) AS n_open
FROM r WHERE is_current GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1""")
SNAPSHOT_KEY_VIOLATIONS = """SELECT customer_id, count(*) AS n_rows FROM customer_snapshot
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1"""

RECORD_COUNTS = _with(STAGE, SEED1, SEED2, ("t1", type1_apply("seed1", "stage")), ("t2", type2_apply("seed2", "stage")),
                      body="""SELECT (SELECT count(*) FROM t1) AS type1_rows, (SELECT count(*) FROM t2) AS type2_rows,
    (SELECT count(*) FROM t2 WHERE is_current) AS type2_open_rows""")
COUNT_ROWS = _with(STAGE, body="""SELECT (SELECT count(*) FROM customer_snapshot) AS snapshot_rows,
    (SELECT count(*) FROM customer_cdc) AS feed_rows, (SELECT count(*) FROM stage) AS staged_rows""")
INITIALIZE = """SELECT count(*) AS snapshot_rows, count(*) AS type1_rows, count(*) AS type2_rows FROM customer_snapshot"""

CHANGE_CLASSIFICATION = _with(STAGE, body=f"""SELECT customer_id, op, transition,
    CASE WHEN op IN ('I', 'U') AND customer_id IS NULL THEN 'key_error'
         WHEN transition IN ('I_not_live', 'U_not_live') THEN 'insert'
         WHEN transition IN ('I_live', 'U_differs', 'U_equal') THEN 'overwrite'
         WHEN transition = 'D_live' THEN 'remove' ELSE 'none' END AS type1_action,
    CASE WHEN transition IN ('I_not_live', 'U_not_live') THEN 'open'
         WHEN transition = 'I_live' THEN 'open_second'
         WHEN transition = 'U_differs' THEN 'close_and_open'
         WHEN transition = 'D_live' THEN 'close' ELSE 'none' END AS type2_action
FROM (
  SELECT s.customer_id, s.op,
    CASE WHEN s.op = 'I' AND t.customer_id IS NULL THEN 'I_not_live'
         WHEN s.op = 'I' THEN 'I_live'
         WHEN s.op = 'U' AND t.customer_id IS NULL THEN 'U_not_live'
         WHEN s.op = 'U' AND {_differs('t', 's')} THEN 'U_differs'
         WHEN s.op = 'U' THEN 'U_equal'
         WHEN s.op = 'D' AND t.customer_id IS NOT NULL THEN 'D_live'
         WHEN s.op = 'D' THEN 'D_not_live'
         ELSE 'other' END AS transition
  FROM stage s LEFT JOIN customer_snapshot t ON s.customer_id = t.customer_id)""")
TRANSITION_SUMMARY = f"SELECT transition, count(*) AS n_keys FROM ({CHANGE_CLASSIFICATION}) GROUP BY transition"

DIMENSION_DIFF = _with(STAGE, SEED1, ("after", type1_apply("seed1", "stage")), body="""SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
    CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM seed1 b FULL OUTER JOIN after a ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_id IS NULL OR a.name IS DISTINCT FROM b.name
   OR a.email IS DISTINCT FROM b.email OR a.city IS DISTINCT FROM b.city
   OR a.created_at IS DISTINCT FROM b.created_at OR a.updated_at IS DISTINCT FROM b.updated_at""")


def _reconcile(rows: str, versions: str, labels: tuple[str, str, str, str]) -> str:
    only_rows, only_v, several, differ = labels
    return f"""SELECT customer_id, issue FROM (
  SELECT coalesce(r.customer_id, o.customer_id) AS customer_id,
    CASE WHEN o.n IS NULL THEN '{only_rows}'
         WHEN r.n IS NULL THEN '{only_v}'
         WHEN o.n > 1 THEN '{several}'
         WHEN {_differs('r', 'o')} THEN '{differ}' END AS issue
  FROM (SELECT customer_id, count(*) AS n, min(name) AS name, min(email) AS email, min(city) AS city
        FROM {rows} GROUP BY customer_id) r
  FULL OUTER JOIN (SELECT customer_id, count(*) AS n, min(name) AS name, min(email) AS email, min(city) AS city
        FROM {versions} WHERE is_current GROUP BY customer_id) o
  ON r.customer_id IS NOT DISTINCT FROM o.customer_id)
WHERE issue IS NOT NULL"""


SCD1_SCD2_RECONCILE = _with(STAGE, SEED1, SEED2, ("t1", type1_apply("seed1", "stage")), ("t2", type2_apply("seed2", "stage")),
                            body=_reconcile("t1", "t2", ("only_type1", "only_type2", "several_open", "attributes_differ")))
SNAPSHOT_HISTORY_RECONCILE = _reconcile(
    "customer_snapshot", "customer_history", ("missing_in_history", "missing_in_snapshot", "several_open", "attributes_differ")
)

FEED_REJECTS = """SELECT * FROM (SELECT *,
    CASE WHEN customer_id IS NULL THEN 'null_key'
         WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
         WHEN change_ts IS NULL THEN 'null_change_ts' END AS reason
  FROM customer_cdc) WHERE reason IS NOT NULL"""
FEED_REDELIVERIES = """SELECT change_seq, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM customer_cdc GROUP BY change_seq HAVING count(*) > 1"""
LATE_CHANGES = """SELECT c.change_seq, c.customer_id, c.change_ts, c.source_file, f.landed_at,
    CAST(date_diff('microsecond', c.change_ts, f.landed_at) AS BIGINT) AS lateness_us
FROM customer_cdc c JOIN cdc_files f ON c.source_file = f.source_file
WHERE c.change_ts IS NOT NULL
  AND c.change_ts < (SELECT max(g.landed_at) FROM cdc_files g WHERE g.landed_at < f.landed_at)"""
FEED_PROFILE = """SELECT source_file, op, count(*) AS n_rows, count(DISTINCT customer_id) AS n_keys
FROM customer_cdc GROUP BY source_file, op"""
CHANGE_HEAVY_HITTERS = """SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, customer_id ASC) AS INTEGER) AS rank,
    customer_id, n_changes
FROM (SELECT customer_id, count(*) AS n_changes FROM customer_cdc WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY n_changes DESC, customer_id ASC LIMIT 10"""
SALES_WITH_VALID_VERSION = """WITH valid AS (
  SELECT s.sale_id, h.surrogate_id, h.name, h.email, h.city,
         row_number() OVER (PARTITION BY s.sale_id ORDER BY h.effective_from DESC, h.surrogate_id DESC) AS place
  FROM customer_sales s JOIN customer_history h
    ON h.customer_id = s.customer_id AND h.effective_from <= s.sold_at
   AND (h.effective_to IS NULL OR h.effective_to > s.sold_at))
SELECT s.*, v.surrogate_id, v.name, v.email, v.city
FROM customer_sales s LEFT JOIN valid v ON v.sale_id = s.sale_id AND v.place = 1"""

VERSION_COUNTS = """SELECT customer_id, count(*) AS n_versions, count(*) FILTER (WHERE is_current) AS n_open,
    min(effective_from) AS first_from, max(effective_from) AS last_from
FROM customer_history GROUP BY customer_id"""
SCD2_AS_OF = """SELECT * FROM customer_history
WHERE effective_from <= TIMESTAMP '2023-06-30 00:00:00'
  AND (effective_to IS NULL OR effective_to > TIMESTAMP '2023-06-30 00:00:00')"""
HISTORY_CHANGES_BETWEEN = """SELECT * FROM (SELECT *,
    CASE WHEN fi AND ti THEN 'opened_and_closed' WHEN fi THEN 'opened' WHEN ti THEN 'closed' END AS event
  FROM (SELECT *,
      coalesce(effective_from >= TIMESTAMP '2023-10-01 00:00:00' AND effective_from < TIMESTAMP '2024-01-01 00:00:00', FALSE) AS fi,
      coalesce(effective_to >= TIMESTAMP '2023-10-01 00:00:00' AND effective_to < TIMESTAMP '2024-01-01 00:00:00', FALSE) AS ti
    FROM customer_history))
WHERE event IS NOT NULL"""
LIVE_COUNT_BY_DAY = """SELECT CAST(d.day AS DATE) AS day, count(DISTINCT h.customer_id) AS live_customers
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS day) d
LEFT JOIN customer_history h
  ON h.customer_id IS NOT NULL AND h.effective_from <= d.day + INTERVAL 12 HOUR
 AND (h.effective_to IS NULL OR h.effective_to > d.day + INTERVAL 12 HOUR)
GROUP BY d.day"""
HISTORY_INTEGRITY = """WITH p AS (
  SELECT * FROM customer_history
  WHERE customer_id IS NOT NULL AND effective_from IS NOT NULL AND (effective_to IS NULL OR effective_to > effective_from))
SELECT surrogate_id, customer_id, 'null_key' AS rule FROM customer_history WHERE customer_id IS NULL
UNION ALL SELECT surrogate_id, customer_id, 'open_with_end' FROM customer_history WHERE is_current AND effective_to IS NOT NULL
UNION ALL SELECT surrogate_id, customer_id, 'closed_without_end' FROM customer_history WHERE NOT is_current AND effective_to IS NULL
UNION ALL SELECT surrogate_id, customer_id, 'inverted' FROM customer_history WHERE effective_to < effective_from
UNION ALL SELECT surrogate_id, customer_id, 'several_open' FROM customer_history h
  WHERE is_current AND customer_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM customer_history o WHERE o.is_current AND o.customer_id = h.customer_id AND o.surrogate_id <> h.surrogate_id)
UNION ALL SELECT a.surrogate_id, a.customer_id, 'overlap' FROM p a WHERE EXISTS (
    SELECT 1 FROM p b WHERE b.customer_id = a.customer_id AND b.surrogate_id <> a.surrogate_id
      AND b.effective_from < coalesce(a.effective_to, TIMESTAMP '9999-12-31 23:59:59')
      AND a.effective_from < coalesce(b.effective_to, TIMESTAMP '9999-12-31 23:59:59'))"""


DIMENSIONS_FROM_FEED = _with(STAGE, ("rows", "SELECT * FROM stage WHERE op IN ('I', 'U')"), body="""
SELECT 'type1' AS dimension, CAST(NULL AS BIGINT) AS surrogate_id, customer_id, name, email, city,
    CAST(NULL AS TIMESTAMP) AS effective_from, CAST(NULL AS TIMESTAMP) AS effective_to,
    CAST(NULL AS BOOLEAN) AS is_current, created_at, updated_at FROM rows
UNION ALL SELECT 'type2', row_number() OVER (ORDER BY op = 'I', customer_id), customer_id, name, email, city,
    change_ts, NULL, TRUE, created_at, updated_at FROM rows""")

SCD2_INCREMENT = _with(STAGE, HIST, ("after", type2_apply("hist", "stage")), body="""
SELECT a.*, CASE WHEN h.surrogate_id IS NULL THEN 'opened' ELSE 'closed' END AS change
FROM after a LEFT JOIN hist h ON a.surrogate_id = h.surrogate_id
WHERE h.surrogate_id IS NULL OR (h.is_current AND NOT a.is_current)""")

SCD2_SYNC_SNAPSHOT = f"""WITH closing AS (
    SELECT h.surrogate_id FROM customer_history h LEFT JOIN customer_snapshot s ON h.customer_id = s.customer_id
    WHERE h.is_current AND h.customer_id IS NOT NULL AND (s.customer_id IS NULL OR {_differs("h", "s")})),
opening AS (SELECT * FROM customer_snapshot s WHERE NOT EXISTS (
    SELECT 1 FROM customer_history h WHERE h.is_current AND h.customer_id = s.customer_id AND {_equal("h", "s")}))
SELECT surrogate_id, customer_id, name, email, city, effective_from,
    CASE WHEN c THEN TIMESTAMP '2024-01-01' ELSE effective_to END AS effective_to,
    is_current AND NOT c AS is_current, created_at,
    CASE WHEN c THEN TIMESTAMP '2024-01-01' ELSE updated_at END AS updated_at
FROM (SELECT *, surrogate_id IN (SELECT surrogate_id FROM closing) AS c FROM customer_history)
UNION ALL SELECT (SELECT coalesce(max(surrogate_id), 0) FROM customer_history) + row_number() OVER (ORDER BY customer_id),
    customer_id, name, email, city,
    CASE WHEN customer_id IN (SELECT customer_id FROM customer_history WHERE customer_id IS NOT NULL)
        THEN TIMESTAMP '2024-01-01' ELSE created_at END, NULL, TRUE, created_at, updated_at
FROM opening"""

SCD2_REPAIR_HISTORY = """WITH single AS (
    SELECT * FROM customer_history
    WHERE customer_id IS NOT NULL AND effective_from IS NOT NULL AND (effective_to IS NULL OR effective_to > effective_from)
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_from ORDER BY surrogate_id DESC) = 1),
ended AS (SELECT *, least(effective_to, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from)) AS e
    FROM single)
SELECT surrogate_id, customer_id, name, email, city, effective_from, e AS effective_to, e IS NULL AS is_current, created_at,
    CASE WHEN e IS DISTINCT FROM effective_to THEN e ELSE updated_at END AS updated_at
FROM ended"""

ATTRIBUTE_CHANGE_LOG = "WITH pairs AS (SELECT *, lag(surrogate_id) OVER w AS before, " + ", ".join(
    f"lag({a}) OVER w AS old_{a}" for a in ATTRS
) + """ FROM customer_history WHERE customer_id IS NOT NULL AND effective_from IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from, surrogate_id))
""" + "\nUNION ALL ".join(
    f"""SELECT surrogate_id, customer_id, '{a}' AS attribute, old_{a} AS old_value, {a} AS new_value,
    effective_from AS changed_at FROM pairs WHERE before IS NOT NULL AND old_{a} IS DISTINCT FROM {a}"""
    for a in ATTRS
)

REVENUE_BY_CITY = f"""WITH sales AS (SELECT v.city AS city_then, s.city AS city_now, v.amount_cents
    FROM ({SALES_WITH_VALID_VERSION}) v LEFT JOIN customer_snapshot s ON v.customer_id = s.customer_id)
SELECT city, sum(t) AS n_then, coalesce(sum(amount_cents) FILTER (t = 1), 0) AS amount_then,
    sum(1 - t) AS n_now, coalesce(sum(amount_cents) FILTER (t = 0), 0) AS amount_now
FROM (SELECT city_then AS city, 1 AS t, amount_cents FROM sales UNION ALL SELECT city_now, 0, amount_cents FROM sales)
GROUP BY city"""

SALES_FACT = f"""WITH sales AS ({SALES_WITH_VALID_VERSION}),
placeholders AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id ASC NULLS LAST)
    + (SELECT coalesce(max(surrogate_id), 0) FROM customer_history) AS id
  FROM (SELECT DISTINCT customer_id FROM sales WHERE surrogate_id IS NULL))
SELECT s.sale_id, CAST(coalesce(s.surrogate_id, p.id) AS BIGINT) AS surrogate_id, s.sold_at, s.amount_cents,
    s.surrogate_id IS NULL AS is_placeholder
FROM sales s LEFT JOIN placeholders p ON s.surrogate_id IS NULL AND s.customer_id IS NOT DISTINCT FROM p.customer_id"""

CUSTOMER_MONTHS = """WITH months AS (
  SELECT m AS first, m + INTERVAL 1 MONTH AS next
  FROM range(TIMESTAMP '2018-12-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) t(m)),
valid AS (
  SELECT first, next, customer_id, surrogate_id
  FROM months JOIN customer_history ON customer_id IS NOT NULL AND effective_from < next
   AND (effective_to IS NULL OR effective_to >= next)
  QUALIFY row_number() OVER (PARTITION BY first, customer_id ORDER BY effective_from DESC, surrogate_id DESC) = 1),
present AS (
  SELECT first, next, customer_id FROM valid
  UNION SELECT first, next, customer_id FROM months JOIN customer_sales ON sold_at >= first AND sold_at < next)
SELECT CAST(p.first AS DATE) AS month, p.customer_id, any_value(v.surrogate_id) AS surrogate_id,
    count(s.sale_id) FILTER (s.sold_at >= p.first) AS n_sales,
    CAST(coalesce(sum(s.amount_cents) FILTER (s.sold_at >= p.first), 0) AS BIGINT) AS amount_cents,
    CAST(coalesce(sum(s.amount_cents), 0) AS BIGINT) AS amount_to_date
FROM present p
LEFT JOIN valid v ON v.first = p.first AND v.customer_id = p.customer_id
LEFT JOIN customer_sales s ON s.customer_id IS NOT DISTINCT FROM p.customer_id AND s.sold_at < p.next
GROUP BY p.first, p.customer_id"""

WITHOUT_DELETED_CUSTOMERS = _with(STAGE, HIST, ("after", type2_apply("hist", "stage")), ("deleted", """
  SELECT customer_id FROM stage WHERE op = 'D' AND customer_id IS NOT NULL
  UNION SELECT customer_id FROM hist h WHERE customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM stage s WHERE s.customer_id = h.customer_id)
   AND NOT EXISTS (SELECT 1 FROM customer_snapshot s WHERE s.customer_id = h.customer_id)
   AND NOT EXISTS (SELECT 1 FROM hist o WHERE o.customer_id = h.customer_id AND o.is_current)"""), body="""
SELECT a.* REPLACE (CASE WHEN d.customer_id IS NULL THEN name END AS name,
    CASE WHEN d.customer_id IS NULL THEN email END AS email, CASE WHEN d.customer_id IS NULL THEN city END AS city)
FROM after a LEFT JOIN deleted d ON a.customer_id = d.customer_id""")


BITEMPORAL_HISTORY = """WITH landed AS (
  SELECT c.*, f.landed_at FROM customer_cdc c JOIN cdc_files f ON c.source_file = f.source_file
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY f.landed_at, c.source_file) = 1),
changes AS (
  SELECT customer_id, name, email, city, op, change_ts AS valid_from, change_seq, landed_at AS known FROM landed
  WHERE customer_id IS NOT NULL AND change_ts IS NOT NULL AND op IN ('I', 'U', 'D')
  UNION ALL
  SELECT customer_id, name, email, city, 'I', created_at, NULL, TIMESTAMP '2024-01-01' FROM customer_snapshot),
moments AS (SELECT DISTINCT customer_id, known AS moment FROM changes),
seen AS (
  SELECT c.customer_id, change_seq, moment, lead(valid_from) OVER (
    PARTITION BY c.customer_id, moment ORDER BY valid_from, change_seq NULLS FIRST) AS valid_to
  FROM changes c JOIN moments m ON c.customer_id = m.customer_id AND known <= moment),
ends AS (
  SELECT customer_id, change_seq, valid_to, min(moment) AS known_from FROM seen GROUP BY ALL),
periods AS (
  SELECT *, lead(known_from) OVER (PARTITION BY customer_id, change_seq ORDER BY known_from) AS known_to FROM ends)
SELECT c.customer_id, name, email, city, valid_from, valid_to, known_from, known_to
FROM changes c JOIN periods p ON c.customer_id = p.customer_id AND c.change_seq IS NOT DISTINCT FROM p.change_seq
WHERE op <> 'D' AND valid_to IS DISTINCT FROM valid_from"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
BY_QUERY: dict[str, str] = {
    "stage_changes": STAGE_CHANGES,
    "latest_per_key": LATEST_PER_KEY,
    "rank_changes": RANK_CHANGES,
    "sort_changes": SORT_CHANGES,
    "initialize": INITIALIZE,
    "scd1_seed": SEED_TYPE1,
    "scd2_seed": SEED_TYPE2,
    "snapshot_scan": "SELECT * FROM customer_snapshot",
    "change_feed_scan": "SELECT * FROM customer_cdc",
    "snapshot_key_violations": SNAPSHOT_KEY_VIOLATIONS,
    "scd1_apply": SCD1_APPLY,
    "scd1_rerun_same_feed": SCD1_RERUN,
    "scd1_restart_after_stop": SCD1_RESTART,
    "scd1_delete": SCD1_DELETE,
    "semi_join_deletes": SEMI_JOIN_DELETES,
    "scd1_upsert": SCD1_UPSERT,
    "merge_match": MERGE_MATCH,
    "sort_by_key": SORT_BY_KEY,
    "dimension_diff": DIMENSION_DIFF,
    "scd2_apply": SCD2_APPLY,
    "scd2_apply_to_history": SCD2_TO_HISTORY,
    "scd2_rerun_same_feed": SCD2_RERUN,
    "scd2_restart_after_stop": SCD2_RESTART,
    "scd2_current": SCD2_CURRENT,
    "detect_changes": DETECT_CHANGES,
    "join_changed_versions": JOIN_CHANGED_VERSIONS,
    "join_deleted_versions": JOIN_DELETED_VERSIONS,
    "anti_join_current": ANTI_JOIN_CURRENT,
    "scd2_close_changed": SCD2_CLOSE_CHANGED,
    "scd2_close_deleted": SCD2_CLOSE_DELETED,
    "scd2_open_updated": SCD2_OPEN_UPDATED,
    "scd2_open_inserted": SCD2_OPEN_INSERTED,
    "surrogate_keys": SURROGATE_KEYS,
    "key_violations": KEY_VIOLATIONS,
    "key_violations_after_apply": KEY_VIOLATIONS_AFTER_APPLY,
    "sort_history": SORT_HISTORY,
    "count_current": COUNT_CURRENT,
    "record_counts": RECORD_COUNTS,
    "count_rows": COUNT_ROWS,
    "change_classification": CHANGE_CLASSIFICATION,
    "transition_summary": TRANSITION_SUMMARY,
    "scd1_scd2_reconcile": SCD1_SCD2_RECONCILE,
    "snapshot_history_reconcile": SNAPSHOT_HISTORY_RECONCILE,
    "feed_rejects": FEED_REJECTS,
    "feed_redeliveries": FEED_REDELIVERIES,
    "late_changes": LATE_CHANGES,
    "feed_profile": FEED_PROFILE,
    "change_heavy_hitters": CHANGE_HEAVY_HITTERS,
    "version_counts": VERSION_COUNTS,
    "scd2_point_in_time_join": SALES_WITH_VALID_VERSION,
    "scd2_as_of": SCD2_AS_OF,
    "history_changes_between": HISTORY_CHANGES_BETWEEN,
    "live_count_by_day": LIVE_COUNT_BY_DAY,
    "history_integrity": HISTORY_INTEGRITY,
    "dimensions_from_feed": DIMENSIONS_FROM_FEED,
    "scd2_apply_increment": SCD2_INCREMENT,
    "scd2_sync_snapshot": SCD2_SYNC_SNAPSHOT,
    "scd2_repair_history": SCD2_REPAIR_HISTORY,
    "bitemporal_history": BITEMPORAL_HISTORY,
    "attribute_change_log": ATTRIBUTE_CHANGE_LOG,
    "revenue_by_city_then_and_now": REVENUE_BY_CITY,
    "sales_fact_load": SALES_FACT,
    "customer_month_snapshot": CUSTOMER_MONTHS,
    "erase_deleted_customers": WITHOUT_DELETED_CUSTOMERS,
}
