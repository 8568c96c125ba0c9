"""Independent SQL statements (DuckDB dialect) of what several jobs return, used to test them.

Each statement reads the raw tables registered as views under their names
(deal_lines, buyers, goods, canon_terms, page_feed). The statements restate
the cleaning rules independently of the Spark code: regex-based date
parsing, Unicode white-space stripping, first rows by ``arg_min``, exact
quantiles by ``quantile_cont``.
"""

# Characters stripped as outer white space: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ymd(y: str, m: str, d: str) -> str:
    return (f"try_cast(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)")


def _parse(x: str) -> str:
    s = _strip(x)
    iso = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dot = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"
    sl = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    nm = rf"^([0-9]{{1,2}}){_WS}+([A-Za-z]{{3}}){_WS}+([0-9]{{4}})$"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

    def g(p, i):
        return f"regexp_extract({s}, '{p}', {i})"

    mon = f"list_position({months}, lower({g(nm, 2)}))"
    return f"""(CASE
        WHEN {s} IS NULL THEN NULL
        WHEN strpos({s}, '-') > 0 AND length(split_part({s}, '-', 1)) = 4 THEN
            CASE WHEN regexp_full_match({s}, '{iso}') AND {g(iso, 1)} <> '0000'
                 THEN {_ymd(g(iso, 1), g(iso, 2), g(iso, 3))} END
        WHEN strpos({s}, '.') > 0 THEN
            CASE WHEN regexp_full_match({s}, '{dot}') AND {g(dot, 3)} <> '0000'
                 THEN {_ymd(g(dot, 3), g(dot, 2), g(dot, 1))} END
        WHEN strpos({s}, '/') > 0 THEN
            CASE WHEN regexp_full_match({s}, '{sl}') AND {g(sl, 3)} <> '0000'
                 THEN {_ymd(g(sl, 3), g(sl, 2), g(sl, 1))} END
        ELSE
            CASE WHEN regexp_full_match({s}, '{nm}') AND {mon} > 0 AND {g(nm, 3)} <> '0000'
                 THEN {_ymd(g(nm, 3), f'CAST({mon} AS VARCHAR)', g(nm, 1))} END
    END)"""


def _fold(x: str) -> str:
    return f"replace(replace(lower({_strip(x)}), '0', 'о'), '  ', ' ')"


_SALE = "order_id, order_date, client_id, product_id, quantity, unit_price, discount, revenue, cost, manager"
_AMOUNT = "round_even(CAST(quantity AS DECIMAL(38,10)) * unit_price * (1 - discount), 2)"

# Typed, deduplicated sale lines: parsed date and imputed revenue next to the raw columns.
_LINES = f"""
dedup AS (SELECT DISTINCT {_SALE} FROM deal_lines),
lines AS (
    SELECT *, {_parse('order_date')} AS sale_date,
           CAST(coalesce(revenue, {_AMOUNT}) AS DECIMAL(18,2)) AS revenue_filled
    FROM dedup)
"""

# Cleaned first-row dimensions.
_DIMS = f"""
bfirst AS (SELECT client_id, arg_min(client_name, src_row) AS client_name,
                  arg_min(client_type, src_row) AS client_type, arg_min(region, src_row) AS region
           FROM buyers GROUP BY client_id),
gfirst AS (SELECT product_id, arg_min(product_name, src_row) AS product_name,
                  arg_min(category, src_row) AS category FROM goods GROUP BY product_id),
clients AS (SELECT b.client_id, {_strip('b.client_name')} AS client_name, {_strip('b.client_type')} AS client_type,
                   coalesce(c.display, {_strip('b.region')}) AS region
            FROM bfirst b LEFT JOIN canon_terms c ON c.domain = 'region' AND c.term = {_fold('b.region')}),
products AS (SELECT g.product_id, {_strip('g.product_name')} AS product_name,
                    coalesce(c.display, {_strip('g.category')}) AS category
             FROM gfirst g LEFT JOIN canon_terms c ON c.domain = 'category' AND c.term = {_fold('g.category')})
"""

DISTINCT_SALE_LINES_SQL = f"SELECT DISTINCT {_SALE} FROM deal_lines"

FIRST_DIMENSION_ROWS_SQL = """
SELECT 'buyers' AS dim, client_id AS key, min(src_row) AS src_row FROM buyers GROUP BY client_id
UNION ALL
SELECT 'goods', product_id, min(src_row) FROM goods GROUP BY product_id
"""

REPEATED_DIMENSION_KEYS_SQL = """
SELECT 'buyers' AS dim, client_id AS key, count(*) AS rows FROM buyers GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'goods', product_id, count(*) FROM goods GROUP BY product_id HAVING count(*) > 1
"""

STRIPPED_DIMENSION_TEXT_SQL = f"""
SELECT 'buyers' AS source, src_row, 'client_name' AS field, {_strip('client_name')} AS value FROM buyers
UNION ALL SELECT 'buyers', src_row, 'client_type', {_strip('client_type')} FROM buyers
UNION ALL SELECT 'goods', src_row, 'product_name', {_strip('product_name')} FROM goods
"""

CANONICAL_LABELS_SQL = f"""
WITH raw AS (SELECT DISTINCT 'region' AS domain, region AS raw FROM buyers
             UNION SELECT DISTINCT 'category', category FROM goods)
SELECT r.domain, r.raw, CASE WHEN r.raw IS NULL THEN NULL ELSE coalesce(c.display, {_strip('r.raw')}) END AS canonical
FROM raw r LEFT JOIN canon_terms c ON c.domain = r.domain AND c.term = {_fold('r.raw')}
"""

PARSED_ORDER_DATES_SQL = f"SELECT DISTINCT order_date AS raw, {_parse('order_date')} AS order_date FROM deal_lines"

IMPUTED_REVENUE_SQL = f"""
WITH {_LINES}
SELECT order_id, order_date, client_id, product_id, quantity, unit_price, discount,
       revenue_filled AS revenue, cost, manager, revenue IS NULL AS imputed FROM lines
"""

REPAIRED_QUANTITY_SQL = f"""
WITH {_LINES}
SELECT order_id, order_date, client_id, product_id,
       CASE WHEN quantity <= 0 THEN 1 ELSE quantity END AS quantity, unit_price, discount,
       revenue_filled AS revenue, cost, manager, coalesce(quantity <= 0, false) AS repaired FROM lines
"""

LINE_MARGIN_SQL = f"""
WITH {_LINES}
SELECT order_id, order_date, client_id, product_id, revenue_filled AS revenue, cost,
       CAST(revenue_filled - cost AS DECIMAL(18,2)) AS margin,
       CASE WHEN revenue_filled <> 0 THEN CAST(round_even(CAST(revenue_filled - cost AS DECIMAL(38,10)) * 100
            / revenue_filled, 2) AS DOUBLE) END AS margin_pct
FROM lines
"""

REVENUE_FENCE_SQL = f"""
WITH {_LINES},
q AS (SELECT count(revenue_filled) AS n,
             quantile_cont(CAST(revenue_filled AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(revenue_filled AS DOUBLE), 0.75) AS q3 FROM lines)
SELECT n, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
"""

_SCORED = f"""
WITH {_LINES},
st AS (SELECT quantile_cont(CAST(revenue_filled AS DOUBLE), 0.25) AS q1,
              quantile_cont(CAST(revenue_filled AS DOUBLE), 0.75) AS q3,
              CAST(sum(revenue_filled) AS DOUBLE) / count(revenue_filled) AS mu,
              stddev_samp(CAST(revenue_filled AS DOUBLE)) AS sd FROM lines),
scored AS (SELECT l.*, CASE WHEN st.sd > 0 THEN round_even((CAST(l.revenue_filled AS DOUBLE) - st.mu) / st.sd, 3) END AS z_score,
                  st.q3 + 1.5 * (st.q3 - st.q1) AS fence
           FROM lines l, st)
"""

REVENUE_Z_SCORES_SQL = _SCORED + """
SELECT order_id, order_date, client_id, product_id, revenue_filled AS revenue, z_score FROM scored
"""

OUTLIER_FLAGS_SQL = _SCORED + """
SELECT order_id, order_date, client_id, product_id, revenue_filled AS revenue, z_score,
       CASE WHEN CAST(revenue_filled AS DOUBLE) > fence OR abs(z_score) > 3 THEN 1 ELSE 0 END AS is_outlier
FROM scored
"""

REPAIR_COUNTS_SQL = _SCORED + """
SELECT (SELECT count(*) FROM deal_lines) AS raw_rows, count(*) AS kept_rows,
       (SELECT count(*) FROM deal_lines) - count(*) AS removed_rows,
       count(*) FILTER (WHERE revenue IS NULL) AS revenues_imputed,
       count(*) FILTER (WHERE CAST(revenue_filled AS DOUBLE) > fence OR abs(z_score) > 3) AS outliers,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE CAST(revenue_filled AS DOUBLE) > fence
            OR abs(z_score) > 3) / count(*), 2) END AS outlier_pct,
       count(*) FILTER (WHERE quantity <= 0) AS quantities_repaired
FROM scored
"""

JOINED_LINES_SQL = f"""
WITH dedup AS (SELECT DISTINCT {_SALE} FROM deal_lines), {_DIMS}
SELECT d.*, c.client_name, c.client_type, c.region, p.product_name, p.category
FROM dedup d LEFT JOIN clients c ON d.client_id IS NOT DISTINCT FROM c.client_id
LEFT JOIN products p ON d.product_id IS NOT DISTINCT FROM p.product_id
"""

FILLED_MEMBERS_SQL = f"""
SELECT order_id, order_date, client_id, product_id, revenue, client_name,
       coalesce(client_type, 'Не определено') AS client_type, coalesce(region, 'Не определено') AS region,
       product_name, coalesce(category, 'Не определено') AS category
FROM ({JOINED_LINES_SQL})
"""

ORPHAN_COUNTS_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE client_name IS NULL) AS lines_without_client,
       count(*) FILTER (WHERE product_name IS NULL) AS lines_without_product
FROM ({JOINED_LINES_SQL})
"""

DATE_BOUNDS_SQL = f"""
WITH {_LINES}
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) FILTER (WHERE sale_date IS NULL) AS unparsed
FROM lines
"""

ORDER_ID_COLLISIONS_SQL = f"""
WITH {_LINES},
g AS (SELECT order_id, count(*) AS lines,
             count(DISTINCT client_id) + max(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) AS clients,
             count(DISTINCT sale_date) + max(CASE WHEN sale_date IS NULL THEN 1 ELSE 0 END) AS dates
      FROM lines GROUP BY order_id)
SELECT * FROM g WHERE clients >= 2 OR dates >= 2
"""

NORMALISED_DISTINCT_LINES_SQL = f"""
SELECT DISTINCT order_id, {_parse('order_date')} AS order_date,
       CASE WHEN {_parse('order_date')} IS NULL THEN {_strip('order_date')} END AS unparsed_text,
       client_id, product_id, quantity, unit_price, discount, revenue, cost, {_strip('manager')} AS manager
FROM deal_lines
"""

LOAD_FILE_AUDIT_SQL = f"""
WITH t AS (SELECT *, {_parse('order_date')} AS d,
                  date_diff('day', {_parse('order_date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag
           FROM deal_lines),
full_rows AS (SELECT src_file, count(*) AS n FROM (SELECT DISTINCT * FROM deal_lines) GROUP BY src_file),
biz AS (SELECT src_file, count(*) AS n FROM (SELECT DISTINCT src_file, {_SALE} FROM deal_lines) GROUP BY src_file)
SELECT t.src_file, count(*) AS rows, min(loaded_at) AS loaded_at,
       count(*) - any_value(f.n) AS exact_repeats, count(*) - any_value(b.n) AS business_repeats,
       count(*) FILTER (WHERE d IS NULL) AS unparsed_dates, count(*) FILTER (WHERE lag > 7) AS late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t JOIN full_rows f USING (src_file) JOIN biz b USING (src_file)
GROUP BY t.src_file
"""

RAW_NULL_PROFILE_SQL = """
WITH d AS (UNPIVOT (SELECT count(*) AS _rows,
        count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE order_date IS NULL) AS order_date,
        count(*) FILTER (WHERE client_id IS NULL) AS client_id, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
        count(*) FILTER (WHERE quantity IS NULL) AS quantity, count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
        count(*) FILTER (WHERE discount IS NULL) AS discount, count(*) FILTER (WHERE revenue IS NULL) AS revenue,
        count(*) FILTER (WHERE cost IS NULL) AS cost, count(*) FILTER (WHERE manager IS NULL) AS manager,
        count(*) FILTER (WHERE src_file IS NULL) AS src_file, count(*) FILTER (WHERE src_row IS NULL) AS src_row,
        count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at FROM deal_lines)
    ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE nulls),
b AS (UNPIVOT (SELECT count(*) AS _rows,
        count(*) FILTER (WHERE client_id IS NULL) AS client_id, count(*) FILTER (WHERE client_name IS NULL) AS client_name,
        count(*) FILTER (WHERE client_type IS NULL) AS client_type, count(*) FILTER (WHERE region IS NULL) AS region,
        count(*) FILTER (WHERE src_row IS NULL) AS src_row FROM buyers)
    ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE nulls),
g AS (UNPIVOT (SELECT count(*) AS _rows,
        count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE product_name IS NULL) AS product_name,
        count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE base_price IS NULL) AS base_price,
        count(*) FILTER (WHERE base_cost IS NULL) AS base_cost, count(*) FILTER (WHERE src_row IS NULL) AS src_row FROM goods)
    ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE nulls)
SELECT 'deal_lines' AS table_name, column_name, _rows AS rows, nulls, sum(nulls) OVER () AS total_null_cells FROM d
UNION ALL SELECT 'buyers', column_name, _rows, nulls, sum(nulls) OVER () FROM b
UNION ALL SELECT 'goods', column_name, _rows, nulls, sum(nulls) OVER () FROM g
"""

RAW_DUPLICATE_PROFILE_SQL = f"""
SELECT 'deal_lines' AS table_name, (SELECT count(*) FROM deal_lines) AS rows,
       (SELECT count(*) FROM deal_lines) - (SELECT count(*) FROM (SELECT DISTINCT {_SALE} FROM deal_lines)) AS surplus_rows,
       CAST(NULL AS BIGINT) AS surplus_keys
UNION ALL
SELECT 'buyers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT client_id, client_name, client_type, region FROM buyers)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT client_id FROM buyers)) FROM buyers
UNION ALL
SELECT 'goods', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category, base_price, base_cost FROM goods)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM goods)) FROM goods
"""

CLIENT_RFM_METRICS_SQL = f"""
WITH {_LINES}
SELECT client_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM lines)) AS recency,
       count(order_id) AS frequency, CAST(coalesce(sum(revenue_filled), 0) AS DECIMAL(38,2)) AS monetary
FROM lines WHERE client_id IS NOT NULL GROUP BY client_id
"""

ABC_CLASSES_SQL = f"""
WITH {_LINES}, {_DIMS},
named AS (SELECT p.product_name, l.revenue_filled FROM lines l
          LEFT JOIN products p ON l.product_id IS NOT DISTINCT FROM p.product_id),
items AS (SELECT product_name, CAST(coalesce(sum(revenue_filled), 0) AS DECIMAL(38,2)) AS revenue
          FROM named WHERE product_name IS NOT NULL GROUP BY product_name),
run AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_name ROWS UNBOUNDED PRECEDING) AS cum,
               sum(revenue) OVER () AS total,
               row_number() OVER (ORDER BY revenue DESC, product_name) AS position FROM items)
SELECT product_name, revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN total > 0 AND cum > 0 AND cum <= 0.80 * total THEN 'A'
            WHEN total > 0 AND cum > 0 AND cum <= 0.95 * total THEN 'B'
            WHEN total > 0 AND cum > 0 AND cum <= total THEN 'C' END AS abc_class,
       CAST(position AS INTEGER) AS position
FROM run
"""

DUPLICATED_SALES_SQL = "SELECT * FROM deal_lines UNION ALL SELECT * FROM deal_lines WHERE src_row % 67 = 0"

NULLED_SALES_SQL = """
SELECT * REPLACE (CASE WHEN src_row % 101 = 0 THEN NULL ELSE client_id END AS client_id,
                  CASE WHEN src_row % 199 = 0 THEN NULL ELSE revenue END AS revenue) FROM deal_lines
"""

DAMAGED_VALUES_SQL = """
SELECT * REPLACE (CASE WHEN src_row % 251 = 0 THEN CAST(revenue * 8 AS DECIMAL(18,2)) ELSE revenue END AS revenue,
                  CASE WHEN src_row % 503 = 0 THEN -1 ELSE quantity END AS quantity,
                  CASE WHEN src_row % 331 = 0 THEN 'C999999999' ELSE client_id END AS client_id,
                  CASE WHEN src_row % 499 = 0 THEN 'P99999' ELSE product_id END AS product_id) FROM deal_lines
"""

SEASONAL_SAMPLE_SQL = f"""
SELECT * FROM deal_lines
WHERE src_row % 1000 < 400 * CASE month({_parse('order_date')})
    WHEN 11 THEN 1.8 WHEN 12 THEN 2.0 WHEN 3 THEN 1.3 WHEN 6 THEN 1.2 WHEN 7 THEN 1.1 ELSE 1 END
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH first_loads AS (SELECT {_SALE}, min(loaded_at) AS first_load FROM deal_lines GROUP BY ALL),
dated AS (
    SELECT strftime({_parse('order_date')}, '%Y-%m') AS sale_month,
           strftime(timezone('UTC', first_load), '%Y-%m') AS load_month,
           CAST(coalesce(revenue, {_AMOUNT}) AS DECIMAL(18,2)) AS amount
    FROM first_loads),
pairs AS (SELECT sale_month, load_month, count(*) AS lines, coalesce(sum(amount), 0) AS added
          FROM dated WHERE sale_month IS NOT NULL GROUP BY ALL)
SELECT p.sale_month, p.load_month, p.lines, p.added, sum(q.added) FILTER (WHERE upto) AS known,
       CAST(sum(q.added) FILTER (WHERE upto) AS DOUBLE) / nullif(CAST(sum(q.added) AS DOUBLE), 0) AS known_share
FROM pairs p JOIN (SELECT * FROM pairs) q ON p.sale_month = q.sale_month,
     LATERAL (SELECT coalesce(q.load_month, '~') <= coalesce(p.load_month, '~') AS upto)
GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "dedupe_sale_lines": DISTINCT_SALE_LINES_SQL,
    "dimension_first_rows": FIRST_DIMENSION_ROWS_SQL,
    "dimension_key_violations": REPEATED_DIMENSION_KEYS_SQL,
    "strip_dimension_text": STRIPPED_DIMENSION_TEXT_SQL,
    "canonicalize_labels": CANONICAL_LABELS_SQL,
    "parse_order_dates": PARSED_ORDER_DATES_SQL,
    "impute_revenue": IMPUTED_REVENUE_SQL,
    "repair_quantity": REPAIRED_QUANTITY_SQL,
    "line_margin": LINE_MARGIN_SQL,
    "revenue_iqr_fence": REVENUE_FENCE_SQL,
    "revenue_z_scores": REVENUE_Z_SCORES_SQL,
    "flag_outliers": OUTLIER_FLAGS_SQL,
    "repair_counts": REPAIR_COUNTS_SQL,
    "join_dimensions": JOINED_LINES_SQL,
    "fill_unknown_members": FILLED_MEMBERS_SQL,
    "orphan_audit": ORPHAN_COUNTS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "order_id_collisions": ORDER_ID_COLLISIONS_SQL,
    "dedupe_normalised_lines": NORMALISED_DISTINCT_LINES_SQL,
    "load_file_audit": LOAD_FILE_AUDIT_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "profile_nulls": RAW_NULL_PROFILE_SQL,
    "profile_duplicates": RAW_DUPLICATE_PROFILE_SQL,
    "rfm_metrics": CLIENT_RFM_METRICS_SQL,
    "abc_classes": ABC_CLASSES_SQL,
    "inject_duplicates": DUPLICATED_SALES_SQL,
    "inject_nulls": NULLED_SALES_SQL,
    "inject_bad_values": DAMAGED_VALUES_SQL,
    "sample_by_period": SEASONAL_SAMPLE_SQL,
}

# The clean fact restated: typed lines, outlier flags, dimension attributes, labels
# (a list of CTEs, used after WITH).
_FACT = f"""
{_SCORED.strip()[len("WITH "):]},
{_DIMS},
client_rfm AS (
    SELECT client_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM lines)) AS recency,
           count(order_id) AS frequency, CAST(coalesce(sum(revenue_filled), 0) AS DECIMAL(38,2)) AS monetary
    FROM lines WHERE client_id IS NOT NULL GROUP BY client_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY frequency, client_id) AS f_rank FROM client_rfm),
edges AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS re,
                 quantile_cont(CAST(f_rank AS DOUBLE), [0.25, 0.5, 0.75]) AS fe,
                 quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS me FROM ranked),
scores AS (
    SELECT r.*, 5 - (1 + (r.recency > e.re[1])::INT + (r.recency > e.re[2])::INT + (r.recency > e.re[3])::INT) AS r,
           1 + (r.f_rank > e.fe[1])::INT + (r.f_rank > e.fe[2])::INT + (r.f_rank > e.fe[3])::INT AS f,
           1 + (CAST(r.monetary AS DOUBLE) > e.me[1])::INT + (CAST(r.monetary AS DOUBLE) > e.me[2])::INT
             + (CAST(r.monetary AS DOUBLE) > e.me[3])::INT AS m
    FROM ranked r, edges e),
segments AS (
    SELECT *, r + f + m AS rfm_score,
           CASE WHEN r + f + m BETWEEN 3 AND 4 THEN 'Уходящие' WHEN r + f + m BETWEEN 5 AND 7 THEN 'Спящие'
                WHEN r + f + m BETWEEN 8 AND 9 THEN 'Постоянные' WHEN r + f + m BETWEEN 10 AND 12 THEN 'VIP' END AS segment
    FROM scores),
named AS (SELECT p.product_name, s.revenue_filled FROM scored s
          LEFT JOIN products p ON s.product_id IS NOT DISTINCT FROM p.product_id),
items AS (SELECT product_name, CAST(coalesce(sum(revenue_filled), 0) AS DECIMAL(38,2)) AS revenue
          FROM named WHERE product_name IS NOT NULL GROUP BY product_name),
run AS (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_name ROWS UNBOUNDED PRECEDING) AS cum,
               sum(revenue) OVER () AS total FROM items),
abc AS (SELECT product_name, CASE WHEN total > 0 AND cum > 0 AND cum <= 0.80 * total THEN 'A'
                                  WHEN total > 0 AND cum > 0 AND cum <= 0.95 * total THEN 'B'
                                  WHEN total > 0 AND cum > 0 AND cum <= total THEN 'C' END AS abc_class FROM run),
fact AS (
    SELECT s.order_id, s.sale_date AS order_date, s.client_id, s.product_id,
           CASE WHEN s.quantity <= 0 THEN 1 ELSE s.quantity END AS quantity, s.unit_price, s.discount,
           s.revenue_filled AS revenue, s.cost, s.manager, c.client_name,
           coalesce(c.client_type, 'Не определено') AS client_type, coalesce(c.region, 'Не определено') AS region,
           p.product_name, coalesce(p.category, 'Не определено') AS category, s.z_score,
           CASE WHEN CAST(s.revenue_filled AS DOUBLE) > s.fence OR abs(s.z_score) > 3 THEN 1 ELSE 0 END AS is_outlier,
           CAST(s.revenue_filled - s.cost AS DECIMAL(18,2)) AS margin,
           strftime(s.sale_date, '%Y-%m') AS month, a.abc_class, g.segment AS client_segment
    FROM scored s
    LEFT JOIN clients c ON s.client_id IS NOT DISTINCT FROM c.client_id
    LEFT JOIN products p ON s.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN abc a ON p.product_name = a.product_name
    LEFT JOIN segments g ON s.client_id = g.client_id),
bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fact),
members AS (SELECT 'region' AS domain, region AS value FROM fact UNION SELECT 'category', category FROM fact),
first_members AS (SELECT domain, value, row_number() OVER (PARTITION BY domain ORDER BY value) AS position FROM members)
"""


def _window(months: int) -> str:
    """Current window CTE: the last ``months`` calendar months up to the last date, inclusive."""
    return f"""win AS (SELECT CAST(hi - INTERVAL {months} MONTH AS DATE) AS s, hi AS e FROM bounds),
prev AS (SELECT CAST(s - INTERVAL (date_diff('day', s, e) + 1) DAY AS DATE) AS ps, CAST(s - INTERVAL 1 DAY AS DATE) AS pe FROM win)"""


def _comparison(select_filter: str) -> str:
    return f"""
cur AS (SELECT * FROM fact, win WHERE order_date BETWEEN win.s AND win.e AND {select_filter}),
old AS (SELECT * FROM fact, prev WHERE order_date BETWEEN prev.ps AND prev.pe AND {select_filter}),
k AS (SELECT CAST(coalesce((SELECT sum(revenue) FROM cur), 0) AS DECIMAL(38,2)) AS revenue,
             (SELECT count(DISTINCT order_id) FROM cur) AS transactions,
             CAST(coalesce((SELECT sum(revenue) FROM old), 0) AS DECIMAL(38,2)) AS prev_revenue,
             (SELECT count(DISTINCT order_id) FROM old) AS prev_transactions),
k2 AS (SELECT *, CASE WHEN transactions > 0 THEN CAST(revenue AS DOUBLE) / transactions ELSE 0 END AS average_order,
              CASE WHEN prev_transactions > 0 THEN CAST(prev_revenue AS DOUBLE) / prev_transactions ELSE 0 END AS prev_average_order
       FROM k)
SELECT win.s AS cur_start, win.e AS cur_end, prev.ps AS prev_start, prev.pe AS prev_end,
       revenue, transactions, average_order, prev_revenue, prev_transactions, prev_average_order,
       CASE WHEN prev_revenue <> 0 THEN (CAST(revenue AS DOUBLE) - CAST(prev_revenue AS DOUBLE)) / CAST(prev_revenue AS DOUBLE) * 100 END,
       CASE WHEN prev_transactions <> 0 THEN (transactions - prev_transactions) / prev_transactions * 100 END,
       CASE WHEN prev_average_order <> 0 THEN (average_order - prev_average_order) / prev_average_order * 100 END
FROM k2, win, prev
"""


RFM_SCORES_SQL = f"WITH {_FACT.strip()} SELECT client_id, f_rank, r, f, m, r + f + m AS rfm_score FROM scores"

RFM_SEGMENTS_SQL = f"""WITH {_FACT.strip()}
SELECT client_id, recency, frequency, monetary, r, f, m, rfm_score, segment FROM segments"""

SEGMENT_COUNTS_SQL = f"""WITH {_FACT.strip()}
SELECT segment, count(*) AS clients FROM segments WHERE segment IS NOT NULL GROUP BY segment"""

ABC_REVENUE_SUMMARY_SQL = f"""WITH {_FACT.strip()}
SELECT abc_class, CAST(round_even(sum(revenue), 0) AS DECIMAL(38,0)) AS revenue, count(DISTINCT product_name) AS products
FROM fact WHERE abc_class IS NOT NULL GROUP BY abc_class"""

DISTINCT_MEMBERS_SQL = f"""WITH {_FACT.strip()}
SELECT domain, value, CAST(position AS INTEGER), count(*) OVER (PARTITION BY domain) AS n_values FROM first_members"""

PERIOD_PRESETS_SQL = f"""WITH {_FACT.strip()}
SELECT p.preset, p.mode,
       CASE WHEN p.preset = 'year' THEN lo
            WHEN p.mode = 'months' THEN CAST(hi - to_months(p.n) AS DATE)
            ELSE CAST(hi - to_days(p.n) AS DATE) END AS start_date, hi AS end_date
FROM bounds, (VALUES ('month', 'months', 1), ('quarter', 'months', 3), ('default', 'months', 6), ('year', 'months', 0),
                     ('month', 'days', 30), ('quarter', 'days', 90), ('default', 'days', 183), ('year', 'days', 0)) p(preset, mode, n)"""

KPI_TOTALS_SQL = f"""WITH {_FACT.strip()}
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS transactions,
       CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) ELSE 0 END
FROM fact WHERE order_date IS NOT NULL"""

KPI_COMPARISON_SQL = f"""WITH {_FACT.strip()}, {_window(3)},
{_comparison("category = (SELECT value FROM first_members WHERE domain = 'category' AND position = 1) AND is_outlier = 0")}"""

OPENING_VIEW_SQL = f"""WITH {_FACT.strip()}, {_window(6)}, {_comparison("TRUE")}"""

_DEFAULT_ROWS = f"""WITH {_FACT.strip()}, {_window(6)},
cur AS (SELECT fact.* FROM fact, win WHERE order_date BETWEEN win.s AND win.e)"""

REVENUE_BY_REGION_SQL = f"""{_DEFAULT_ROWS}
SELECT region, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(revenue), region) AS INTEGER) AS position FROM cur GROUP BY region"""

REVENUE_BY_CATEGORY_SQL = f"""{_DEFAULT_ROWS}
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(revenue) DESC, category) AS INTEGER) AS position FROM cur GROUP BY category"""

REGION_CATEGORY_MATRIX_SQL = f"""{_DEFAULT_ROWS}
SELECT r.region, c.category, CAST(coalesce(sum(x.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT region FROM cur) r CROSS JOIN (SELECT DISTINCT category FROM cur) c
LEFT JOIN cur x ON x.region = r.region AND x.category = c.category
GROUP BY r.region, c.category"""

OUTLIER_POINTS_SQL = f"""{_DEFAULT_ROWS} SELECT order_date, revenue FROM cur WHERE is_outlier = 1"""

FILTERED_FACT_SQL = f"""WITH {_FACT.strip()}, {_window(3)}
SELECT order_id, order_date, client_id, product_id, region, category, revenue, is_outlier
FROM fact, win WHERE order_date BETWEEN win.s AND win.e AND is_outlier = 0
  AND region IN (SELECT value FROM first_members WHERE domain = 'region' AND position <= 2)"""

PRODUCT_BREAKDOWN_SQL = f"""WITH {_FACT.strip()}
SELECT product_name, category, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(margin), 0) AS DECIMAL(38,2)) AS margin, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       count(*) AS lines,
       CAST(row_number() OVER (ORDER BY coalesce(sum(revenue), 0) DESC, product_name, category) AS INTEGER) AS position
FROM fact WHERE product_name IS NOT NULL GROUP BY product_name, category"""

STAR_MEASURES_SQL = f"""WITH {_FACT.strip()}
SELECT month, client_segment, client_type, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(margin) AS DECIMAL(38,2)) AS margin, count(DISTINCT order_id) AS orders,
       CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) END
FROM fact WHERE order_date IS NOT NULL GROUP BY month, client_segment, client_type"""

DATE_DIMENSION_SQL = f"""WITH {_FACT.strip()}
SELECT CAST(d AS DATE) AS date, year(d) AS year, strftime(d, '%Y-%m') AS month,
       year(d) || 'Q' || quarter(d) AS quarter, CAST(weekofyear(d) AS VARCHAR) AS week, dayname(d) AS dow
FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

CLIENT_RETENTION_SQL = f"""WITH {_FACT.strip()},
bought AS (SELECT client_id, date_trunc('month', order_date) AS m, revenue FROM fact WHERE client_id IS NOT NULL AND order_date IS NOT NULL),
won AS (SELECT client_id, min(m) AS c FROM bought GROUP BY client_id),
sizes AS (SELECT c, count(*) AS n FROM won GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(date_diff('month', c, m) AS INT) AS months_since, count(DISTINCT client_id) AS clients,
       any_value(n) AS cohort_clients, count(DISTINCT client_id) / any_value(n) AS retention,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM bought JOIN won USING (client_id) JOIN sizes USING (c) GROUP BY c, m"""

CLEAN_FACT_SQL = f"""WITH {_FACT.strip()}
SELECT order_id, order_date, client_id, product_id, quantity, unit_price, discount, revenue, cost, manager, client_name,
       client_type, region, product_name, category, z_score, is_outlier, margin,
       CASE WHEN revenue <> 0 THEN CAST(round_even(CAST(margin AS DECIMAL(38,10)) * 100 / revenue, 2) AS DOUBLE) END AS margin_pct,
       year(order_date) AS year, month, year(order_date) || 'Q' || quarter(order_date) AS quarter,
       CAST(weekofyear(order_date) AS VARCHAR) AS week, dayname(order_date) AS dow, abc_class, client_segment
FROM fact"""

ORACLE_SQL.update({
    "clean_sales_mart": CLEAN_FACT_SQL,
    "client_retention": CLIENT_RETENTION_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "segment_client_counts": SEGMENT_COUNTS_SQL,
    "abc_revenue_summary": ABC_REVENUE_SUMMARY_SQL,
    "distinct_members": DISTINCT_MEMBERS_SQL,
    "period_presets": PERIOD_PRESETS_SQL,
    "kpi_totals": KPI_TOTALS_SQL,
    "kpi_period_comparison": KPI_COMPARISON_SQL,
    "opening_view_kpis": OPENING_VIEW_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "region_category_matrix": REGION_CATEGORY_MATRIX_SQL,
    "outlier_points": OUTLIER_POINTS_SQL,
    "filtered_fact": FILTERED_FACT_SQL,
    "product_revenue_breakdown": PRODUCT_BREAKDOWN_SQL,
    "star_measures": STAR_MEASURES_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
})

DASHBOARD_REPORT_SQL = f"""{_DEFAULT_ROWS},
prevrows AS (SELECT fact.* FROM fact, prev WHERE order_date BETWEEN prev.ps AND prev.pe),
k AS (SELECT CAST(coalesce((SELECT sum(revenue) FROM cur), 0) AS DOUBLE) AS revenue,
             CAST((SELECT count(DISTINCT order_id) FROM cur) AS DOUBLE) AS transactions,
             CAST(coalesce((SELECT sum(revenue) FROM prevrows), 0) AS DOUBLE) AS revenue_prev,
             CAST((SELECT count(DISTINCT order_id) FROM prevrows) AS DOUBLE) AS transactions_prev),
k2 AS (SELECT *, CASE WHEN transactions > 0 THEN revenue / transactions ELSE 0 END AS average_order,
              CASE WHEN transactions_prev > 0 THEN revenue_prev / transactions_prev ELSE 0 END AS average_order_prev FROM k),
kpi AS (UNPIVOT (SELECT revenue, transactions, average_order, revenue_prev, transactions_prev, average_order_prev,
        CASE WHEN revenue_prev <> 0 THEN (revenue - revenue_prev) / revenue_prev * 100 END AS revenue_delta_pct,
        CASE WHEN transactions_prev <> 0 THEN (transactions - transactions_prev) / transactions_prev * 100 END AS transactions_delta_pct,
        CASE WHEN average_order_prev <> 0 THEN (average_order - average_order_prev) / average_order_prev * 100 END AS average_order_delta_pct
        FROM k2) ON COLUMNS(*) INTO NAME key1 VALUE value),
months AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS bucket
           FROM (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM cur),
                range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)),
trend AS (SELECT m.bucket, coalesce(sum(c.revenue), 0) AS revenue FROM months m
          LEFT JOIN cur c ON CAST(last_day(c.order_date) AS DATE) = m.bucket GROUP BY m.bucket),
pairs AS (SELECT r.region, c.category, coalesce(sum(x.revenue), 0) AS revenue
          FROM (SELECT DISTINCT region FROM cur) r CROSS JOIN (SELECT DISTINCT category FROM cur) c
          LEFT JOIN cur x ON x.region = r.region AND x.category = c.category GROUP BY r.region, c.category)
SELECT 'kpi' AS section, key1, CAST(NULL AS VARCHAR) AS key2, value FROM kpi
UNION ALL SELECT 'trend', strftime(bucket, '%Y-%m-%d'), NULL, CAST(revenue AS DOUBLE) FROM trend
UNION ALL SELECT 'outlier', strftime(order_date, '%Y-%m-%d'), NULL, CAST(revenue AS DOUBLE) FROM cur WHERE is_outlier = 1
UNION ALL SELECT 'region', region, NULL, CAST(sum(revenue) AS DOUBLE) FROM cur GROUP BY region
UNION ALL SELECT 'category', category, NULL, CAST(sum(revenue) AS DOUBLE) FROM cur GROUP BY category
UNION ALL SELECT 'matrix', region, category, CAST(revenue AS DOUBLE) FROM pairs
"""

ORACLE_SQL["dashboard_report"] = DASHBOARD_REPORT_SQL

CLIENT_DIMENSION_SQL = f"""WITH {_FACT.strip()}
SELECT coalesce(c.client_id, g.client_id) AS client_id, c.client_name, c.client_type, c.region, g.segment AS client_segment
FROM clients c FULL OUTER JOIN segments g ON c.client_id = g.client_id"""

PRODUCT_DIMENSION_SQL = f"""WITH {_FACT.strip()}
SELECT p.product_id, p.product_name, p.category, g.base_price, g.base_cost, a.abc_class
FROM products p JOIN (SELECT product_id, arg_min(base_price, src_row) AS base_price, arg_min(base_cost, src_row) AS base_cost
                      FROM goods GROUP BY product_id) g ON p.product_id IS NOT DISTINCT FROM g.product_id
LEFT JOIN abc a ON p.product_name = a.product_name"""

ORACLE_SQL["client_dimension"] = CLIENT_DIMENSION_SQL
ORACLE_SQL["product_dimension"] = PRODUCT_DIMENSION_SQL

_NULLS = " UNION ALL ".join(
    f"SELECT 1, 'sales_null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM deal_lines" for c in _SALE.split(", "))

QUALITY_REPORT_SQL = f"""WITH {_FACT.strip()},
m(step, metric, value) AS (
    SELECT 1, 'sales_rows', count(*) FROM deal_lines
    UNION ALL {_NULLS}
    UNION ALL SELECT 1, 'sales_duplicate_rows', count(*) - (SELECT count(*) FROM dedup) FROM deal_lines
    UNION ALL SELECT 1, 'buyer_rows', count(*) FROM buyers
    UNION ALL SELECT 1, 'buyer_duplicate_keys', count(*) - count(DISTINCT client_id)
                     - max(CASE WHEN client_id IS NULL THEN 1 ELSE 0 END) FROM buyers
    UNION ALL SELECT 1, 'goods_rows', count(*) FROM goods
    UNION ALL SELECT 1, 'goods_duplicate_keys', count(*) - count(DISTINCT product_id)
                     - max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM goods
    UNION ALL SELECT 2, 'buyers_kept', count(*) FROM clients
    UNION ALL SELECT 2, 'goods_kept', count(*) FROM products
    UNION ALL SELECT 2, 'sales_kept', count(*) FROM dedup
    UNION ALL SELECT 2, 'sales_removed', (SELECT count(*) FROM deal_lines) - count(*) FROM dedup
    UNION ALL SELECT 3, 'regions', count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) FROM clients
    UNION ALL SELECT 3, 'categories', count(DISTINCT category) FROM products
    UNION ALL SELECT 4, 'lines_without_client', count(*) FILTER (WHERE client_name IS NULL) FROM fact
    UNION ALL SELECT 4, 'lines_without_product', count(*) FILTER (WHERE product_name IS NULL) FROM fact
    UNION ALL SELECT 5, 'unparsed_dates', count(*) FILTER (WHERE order_date IS NULL) FROM fact
    UNION ALL SELECT 6, 'revenues_imputed', count(*) FILTER (WHERE revenue IS NULL) FROM dedup
    UNION ALL SELECT 6, 'null_cells_left', sum((order_id IS NULL)::INT + (order_date IS NULL)::INT + (client_id IS NULL)::INT
        + (product_id IS NULL)::INT + (quantity IS NULL)::INT + (unit_price IS NULL)::INT + (discount IS NULL)::INT
        + (revenue IS NULL)::INT + (cost IS NULL)::INT + (manager IS NULL)::INT + (client_name IS NULL)::INT
        + (client_type IS NULL)::INT + (region IS NULL)::INT + (product_name IS NULL)::INT + (category IS NULL)::INT) FROM fact
    UNION ALL SELECT 7, 'q1', (SELECT q1 FROM st)
    UNION ALL SELECT 7, 'q3', (SELECT q3 FROM st)
    UNION ALL SELECT 7, 'upper_fence', (SELECT q3 + 1.5 * (q3 - q1) FROM st)
    UNION ALL SELECT 7, 'outliers', count(*) FILTER (WHERE is_outlier = 1) FROM fact
    UNION ALL SELECT 7, 'outlier_pct', round_even(100.0 * count(*) FILTER (WHERE is_outlier = 1) / count(*), 2) FROM fact
    UNION ALL SELECT 8, 'quantities_repaired', count(*) FILTER (WHERE quantity <= 0) FROM dedup
    UNION ALL SELECT 9, 'revenue_' || abc_class, round_even(sum(revenue), 0) FROM fact WHERE abc_class IS NOT NULL GROUP BY abc_class
    UNION ALL SELECT 9, 'clients_' || segment, count(*) FROM segments WHERE segment IS NOT NULL GROUP BY segment)
SELECT CAST(step AS INTEGER), metric, CAST(value AS DOUBLE) FROM m
"""

ORACLE_SQL["cleaning_quality_report"] = QUALITY_REPORT_SQL

SUSPICIOUS_DEALS_SQL = _SCORED + f""", judged AS (
    SELECT *, CAST({_AMOUNT} AS DECIMAL(18,2)) AS expected,
           (CAST(revenue_filled AS DOUBLE) > fence OR abs(z_score) > 3) IS TRUE AS outlier FROM scored)
SELECT order_id, order_date, client_id, product_id, quantity, unit_price, discount, revenue_filled AS revenue, manager,
       expected AS expected_revenue, outlier::INT AS is_outlier, (abs(revenue_filled - expected) > 0.01) IS TRUE AS mismatch
FROM judged WHERE outlier OR abs(revenue_filled - expected) > 0.01"""

UPLOAD_ISSUES_SQL = f"""
WITH placed AS (SELECT DISTINCT src_file, src_row, loaded_at, {_SALE} FROM deal_lines),
sales AS (SELECT *, first_value(src_file) OVER w AS kept_file, first_value(src_row) OVER w AS kept_row, row_number() OVER w AS n
          FROM placed WINDOW w AS (PARTITION BY {_SALE} ORDER BY loaded_at, src_row, src_file)),
first AS (SELECT * FROM sales WHERE n = 1)
SELECT src_file, src_row, 'repeat' AS issue, NULL AS raw_value, NULL AS clean_value, kept_file, kept_row FROM sales WHERE n > 1
UNION ALL SELECT src_file, src_row, 'date', order_date, NULL, kept_file, kept_row FROM first WHERE {_parse('order_date')} IS NULL
UNION ALL SELECT src_file, src_row, 'client', client_id, NULL, kept_file, kept_row FROM first
          WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.client_id = first.client_id)
UNION ALL SELECT src_file, src_row, 'product', product_id, NULL, kept_file, kept_row FROM first
          WHERE NOT EXISTS (SELECT 1 FROM goods g WHERE g.product_id = first.product_id)
UNION ALL SELECT src_file, src_row, 'revenue', NULL, CAST(CAST({_AMOUNT} AS DECIMAL(18,2)) AS VARCHAR), kept_file, kept_row
          FROM first WHERE revenue IS NULL
UNION ALL SELECT src_file, src_row, 'quantity', CAST(quantity AS VARCHAR), '1', kept_file, kept_row FROM first WHERE quantity <= 0"""

CROSS_SELL_PAIRS_SQL = f"""WITH {_FACT.strip()},
held AS (SELECT DISTINCT order_id, product_name FROM fact WHERE product_name IS NOT NULL),
each AS (SELECT product_name, count(*) AS n FROM held GROUP BY product_name),
pairs AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN each a ON a.product_name = product_a JOIN each b ON b.product_name = product_b"""

REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {_FACT.strip()}, {_window(6)},
near AS (SELECT *, order_date >= s AS now FROM fact, win, prev WHERE order_date BETWEEN ps AND e),
sums AS (SELECT region, category, product_id, coalesce(sum(revenue) FILTER (now), 0) AS r1, coalesce(sum(revenue) FILTER (NOT now), 0) AS r0,
                coalesce(sum(quantity) FILTER (now), 0) AS q1, coalesce(sum(quantity) FILTER (NOT now), 0) AS q0
         FROM near GROUP BY region, category, product_id),
cents AS (SELECT *, q0 > 0 AND q1 > 0 AS stays, abs((q1 - q0) * CAST(r0 * 100 AS HUGEINT)) AS x FROM sums),
split AS (SELECT *, CASE WHEN stays THEN x // q0 + (2 * (x % q0) > q0 OR (2 * (x % q0) = q0 AND (x // q0) % 2 = 1))::INT ELSE 0 END
                    * sign((q1 - q0) * r0) AS v FROM cents)
SELECT region, category, sum(r1) AS revenue, sum(r0) AS prev_revenue, sum(v) / 100 AS volume_effect,
       sum(CASE WHEN stays THEN (r1 - r0) * 100 - v ELSE 0 END) / 100 AS price_effect,
       sum(CASE WHEN stays THEN 0 ELSE r1 - r0 END) AS assortment_effect
FROM split GROUP BY region, category"""

ORACLE_SQL.update({
    "suspicious_deal_review": SUSPICIOUS_DEALS_SQL,
    "upload_issues": UPLOAD_ISSUES_SQL,
    "cross_sell_pairs": CROSS_SELL_PAIRS_SQL,
    "revenue_change_drivers": REVENUE_CHANGE_DRIVERS_SQL,
})
