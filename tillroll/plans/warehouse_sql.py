"""What the warehouse jobs compute, restated as plain SQL over the landing tables.

The statements run on DuckDB with ``sale_text``, ``customer_export`` and
``landed_files`` registered as views, and give an independent statement of each
job's result that the test suite compares against. Money comes back as DOUBLE;
averages and shares are rounded in integer cents so no floating-point or
decimal-scale rounding can creep in.
"""

# Parsing of sales lines and customer rows, shared by every statement below.
BASE_SQL = r"""
WITH fields AS (
  SELECT file_name, line_no,
         substr(line, 1, 10)  AS f_sale_id,
         substr(line, 11, 10) AS f_customer_id,
         substr(line, 21, 10) AS f_product_id,
         substr(line, 31, 12) AS f_amount,
         substr(line, 43, 8)  AS f_sale_date
  FROM sale_text
), parsed AS (
  SELECT file_name, line_no, f_sale_id, f_customer_id, f_product_id, f_amount, f_sale_date,
    CASE WHEN regexp_full_match(trim(f_sale_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f_sale_id, ' ') AS BIGINT) END AS sale_id,
    CASE WHEN regexp_full_match(trim(f_customer_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f_customer_id, ' ') AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(trim(f_product_id, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(f_product_id, ' ') AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(trim(replace(f_amount, ',', '.'), ' '), '-?[0-9]+(\.[0-9]{2})?')
         THEN TRY_CAST(trim(replace(f_amount, ',', '.'), ' ') AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(f_sale_date, '[0-9]{8}')
         THEN CAST(TRY_STRPTIME(f_sale_date, '%Y%m%d') AS DATE) END AS sale_date
  FROM fields
), sales AS (
  SELECT sale_id, customer_id, product_id, amount, sale_date FROM parsed
), customers AS (
  SELECT file_name, row_no, customer_id,
    CASE WHEN name <> '' THEN name END AS name,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
    CASE WHEN email <> '' THEN email END AS email
  FROM customer_export
), customer_keys AS (
  SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL
), valid AS (
  SELECT * FROM sales WHERE amount > 0
), invalid AS (
  SELECT * FROM sales WHERE amount IS NULL OR amount <= 0
), orphans AS (
  SELECT s.* FROM sales s
  WHERE s.customer_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM customer_keys k WHERE k.customer_id = s.customer_id)
), customer_totals AS (
  SELECT v.customer_id, c.name, SUM(v.amount) AS total, COUNT(v.sale_id) AS n
  FROM valid v LEFT JOIN customers c ON v.customer_id = c.customer_id
  GROUP BY v.customer_id, c.name
), product_totals AS (
  SELECT product_id, SUM(amount) AS total, COUNT(sale_id) AS n FROM valid GROUP BY product_id
), customer_report AS (
  SELECT customer_id, name, CAST(total AS DOUBLE) AS total_amount, CAST(n AS BIGINT) AS sale_count,
         CAST((2 * CAST(total * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_ticket
  FROM customer_totals
), product_report AS (
  SELECT product_id, CAST(total AS DOUBLE) AS total_amount, CAST(n AS BIGINT) AS sale_count,
         CAST((2 * CAST(total * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_ticket
  FROM product_totals
), latest_customers AS (
  SELECT customer_id, name, birth_date, email, file_name FROM (
    SELECT c.*, ROW_NUMBER() OVER (
             PARTITION BY c.customer_id ORDER BY l.landed_at DESC, c.file_name DESC, c.row_no DESC) AS rn
    FROM customers c LEFT JOIN landed_files l ON c.file_name = l.file_name
    WHERE c.customer_id IS NOT NULL) t
  WHERE rn = 1
)
"""

SALE_FIELDS_SQL = BASE_SQL + """
SELECT f_sale_id AS sale_id, f_customer_id AS customer_id, f_product_id AS product_id,
       f_amount AS amount, f_sale_date AS sale_date FROM fields
"""

CLEAN_IDS_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, f_amount AS amount, f_sale_date AS sale_date FROM parsed
"""

CLEAN_AMOUNTS_SQL = BASE_SQL + r"""
SELECT f_sale_id AS sale_id, f_customer_id AS customer_id, f_product_id AS product_id,
       CAST(CASE WHEN regexp_full_match(trim(replace(f_amount, ',', '.'), ' '), '-?[0-9]+(\.[0-9]{2})?')
            THEN TRY_CAST(trim(replace(f_amount, ',', '.'), ' ') AS DECIMAL(18,2)) END AS DOUBLE) AS amount,
       f_sale_date AS sale_date
FROM fields
"""

CLEAN_DATES_SQL = BASE_SQL + """
SELECT f_sale_id AS sale_id, f_customer_id AS customer_id, f_product_id AS product_id, f_amount AS amount,
       CASE WHEN regexp_full_match(f_sale_date, '[0-9]{8}')
            THEN CAST(TRY_STRPTIME(f_sale_date, '%Y%m%d') AS DATE) END AS sale_date
FROM fields
"""

SALES_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date FROM sales
"""

INGESTED_SALES_SQL = BASE_SQL + """
SELECT p.file_name, p.line_no, p.sale_id, p.customer_id, p.product_id,
       CAST(p.amount AS DOUBLE) AS amount, p.sale_date
FROM parsed p
WHERE p.file_name IN (SELECT file_name FROM landed_files WHERE feed = 'sales')
"""

CUSTOMERS_SQL = BASE_SQL + """
SELECT customer_id, name, birth_date, email FROM customers
"""

VALID_SALES_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date FROM valid
"""

INVALID_SALES_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date FROM invalid
"""

ORPHAN_SALES_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date FROM orphans
"""

ORPHAN_INVALID_SALES_SQL = BASE_SQL + """
SELECT sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date FROM orphans
WHERE amount IS NULL OR amount <= 0
"""

QUARANTINE_SQL = BASE_SQL + """
SELECT 'orphan' AS kind, sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date
FROM orphans
UNION ALL
SELECT 'invalid' AS kind, sale_id, customer_id, product_id, CAST(amount AS DOUBLE) AS amount, sale_date
FROM invalid
"""

ENRICHED_SALES_SQL = BASE_SQL + """
SELECT v.sale_id, v.customer_id, v.product_id, CAST(v.amount AS DOUBLE) AS amount, v.sale_date,
       c.name, c.birth_date, c.email
FROM valid v LEFT JOIN customers c ON v.customer_id = c.customer_id
"""

CUSTOMER_SUMMARY_SQL = BASE_SQL + """
SELECT * FROM customer_report
"""

PRODUCT_SUMMARY_SQL = BASE_SQL + """
SELECT * FROM product_report
"""

QUALITY_COUNTS_SQL = BASE_SQL + """
SELECT (SELECT COUNT(*) FROM orphans) AS orphan_count, (SELECT COUNT(*) FROM invalid) AS invalid_count
"""

QUALITY_COUNTS_BY_FILE_SQL = BASE_SQL + """
, per_file AS (
  SELECT p.file_name, COUNT(*) AS line_count,
         COUNT(*) FILTER (WHERE p.customer_id IS NULL OR k.customer_id IS NULL) AS orphan_count,
         COUNT(*) FILTER (WHERE p.amount IS NULL OR p.amount <= 0) AS invalid_count
  FROM parsed p LEFT JOIN customer_keys k ON p.customer_id = k.customer_id
  GROUP BY p.file_name
), files AS (
  SELECT file_name FROM landed_files WHERE feed = 'sales'
  UNION SELECT file_name FROM per_file
)
SELECT f.file_name, CAST(COALESCE(line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(orphan_count, 0) AS BIGINT) AS orphan_count,
       CAST(COALESCE(invalid_count, 0) AS BIGINT) AS invalid_count
FROM files f LEFT JOIN per_file USING (file_name)
"""

SALES_PARSE_QUALITY_SQL = BASE_SQL + """
, joined AS (SELECT * FROM parsed)
SELECT 'sale_id' AS field, COUNT(*) AS rows, COUNT(*) FILTER (WHERE trim(f_sale_id, ' ') = '') AS blank_count,
       COUNT(*) FILTER (WHERE sale_id IS NULL) AS null_count FROM joined
UNION ALL
SELECT 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE trim(f_customer_id, ' ') = ''),
       COUNT(*) FILTER (WHERE customer_id IS NULL) FROM joined
UNION ALL
SELECT 'product_id', COUNT(*), COUNT(*) FILTER (WHERE trim(f_product_id, ' ') = ''),
       COUNT(*) FILTER (WHERE product_id IS NULL) FROM joined
UNION ALL
SELECT 'amount', COUNT(*), COUNT(*) FILTER (WHERE trim(f_amount, ' ') = ''),
       COUNT(*) FILTER (WHERE amount IS NULL) FROM joined
UNION ALL
SELECT 'sale_date', COUNT(*), COUNT(*) FILTER (WHERE trim(f_sale_date, ' ') = ''),
       COUNT(*) FILTER (WHERE sale_date IS NULL) FROM joined
"""

OVERALL_KPIS_SQL = BASE_SQL + """
, t AS (SELECT COALESCE(SUM(CAST(total * 100 AS HUGEINT)), 0) AS c, COALESCE(SUM(n), 0) AS n
        FROM customer_totals)
SELECT CAST(c AS DOUBLE) / 100 AS total_amount, CAST(n AS BIGINT) AS sale_count,
       CASE WHEN n = 0 THEN 0.0 ELSE
         CAST(c // n + CASE WHEN 2 * (c % n) > n OR (2 * (c % n) = n AND (c // n) % 2 = 1)
                            THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_ticket
FROM t
"""

PRODUCT_SHARE_SQL = BASE_SQL + """
, kept AS (SELECT product_id, CAST(total * 100 AS HUGEINT) AS c FROM product_totals
           WHERE regexp_matches(CAST(product_id AS VARCHAR), '7'))
, g AS (SELECT SUM(c) AS g FROM kept)
SELECT product_id, CAST(c AS DOUBLE) / 100 AS total_amount,
       CAST((2000000 * c + g) // (2 * g) AS DOUBLE) / 10000 AS share_pct
FROM kept, g
"""

SEARCH_CUSTOMERS_SQL = BASE_SQL + """
SELECT * FROM customer_report WHERE regexp_matches(name, '^ç|balc', 'i')
"""

SEARCH_PRODUCTS_SQL = BASE_SQL + """
SELECT * FROM product_report WHERE regexp_matches(CAST(product_id AS VARCHAR), '7$|^10009')
"""

TOP_CUSTOMERS_SQL = BASE_SQL + """
SELECT * FROM customer_report
ORDER BY total_amount DESC, customer_id ASC NULLS LAST, name ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_SQL = BASE_SQL + """
SELECT * FROM product_report ORDER BY total_amount DESC, product_id ASC NULLS LAST LIMIT 10
"""

REPORT_PARTS_SQL = BASE_SQL + """
SELECT customer_id, name, total_amount, sale_count, avg_ticket, CAST(NULL AS BIGINT) AS product_id
FROM customer_report
UNION ALL
SELECT NULL, NULL, total_amount, sale_count, avg_ticket, product_id FROM product_report
"""

BOTH_REPORTS_SQL = BASE_SQL + """
SELECT 'customer' AS report, customer_id, name, CAST(NULL AS BIGINT) AS product_id,
       total_amount, sale_count, avg_ticket
FROM customer_report
UNION ALL
SELECT 'product', NULL, NULL, product_id, total_amount, sale_count, avg_ticket FROM product_report
"""

DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, COUNT(*) AS row_count,
       COUNT(DISTINCT {'n': name, 'b': birth_date, 'e': email}) AS distinct_rows,
       COUNT(DISTINCT name) AS name_count
FROM customer_export WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) > 1
"""

CUSTOMER_UPSERT_SQL = BASE_SQL + """
SELECT * FROM latest_customers
"""

CUSTOMER_SUMMARY_LATEST_SQL = BASE_SQL + """
, t AS (SELECT v.customer_id, c.name, SUM(v.amount) AS total, COUNT(v.sale_id) AS n
        FROM valid v LEFT JOIN latest_customers c ON v.customer_id = c.customer_id
        GROUP BY v.customer_id, c.name)
SELECT customer_id, name, CAST(total AS DOUBLE) AS total_amount, CAST(n AS BIGINT) AS sale_count,
       CAST((2 * CAST(total * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_ticket
FROM t
"""

LATE_SALES_FILES_SQL = r"""
WITH files AS (
  SELECT file_name,
         COALESCE(sender, NULLIF(regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_([^_.]+)(_resend)?\.txt$', 1), '')) AS store,
         CAST(TRY_STRPTIME(NULLIF(regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_([^_.]+)(_resend)?\.txt$', 2), ''), '%Y%m%d') AS DATE) AS business_day,
         landed_at
  FROM landed_files WHERE feed = 'sales'
), counted AS (
  SELECT file_name, COUNT(*) AS line_count FROM sale_text GROUP BY file_name
)
SELECT f.file_name, f.store, f.business_day, f.landed_at,
       CAST(date_diff('day', f.business_day, CAST(timezone('UTC', f.landed_at) AS DATE)) - 1 AS INTEGER) AS days_late,
       CAST(COALESCE(c.line_count, 0) AS BIGINT) AS line_count
FROM files f LEFT JOIN counted c USING (file_name)
WHERE date_diff('day', f.business_day, CAST(timezone('UTC', f.landed_at) AS DATE)) - 1 > 0
"""

RESENT_SALES_FILES_SQL = r"""
WITH listed AS (SELECT file_name, landed_at FROM landed_files WHERE feed = 'sales'),
resends AS (
  SELECT file_name, landed_at, regexp_replace(file_name, '_resend\.txt$', '.txt') AS original_file
  FROM listed WHERE regexp_matches(file_name, '_resend\.txt$')
), lines AS (SELECT DISTINCT file_name, line_no, line FROM sale_text),
compared AS (
  SELECT r.file_name, COUNT(DISTINCT l.line_no) AS line_count,
         COUNT(*) FILTER (WHERE l.line = o.line) AS same_lines
  FROM resends r JOIN lines l ON l.file_name = r.file_name
  LEFT JOIN lines o ON o.file_name = r.original_file AND o.line_no = l.line_no
  GROUP BY r.file_name
)
SELECT r.file_name, CASE WHEN o.landed_at IS NOT NULL THEN r.original_file END AS original_file,
       r.landed_at, o.landed_at AS original_landed_at,
       CAST(COALESCE(c.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(c.same_lines, 0) AS BIGINT) AS same_lines
FROM resends r LEFT JOIN listed o ON o.file_name = r.original_file
LEFT JOIN compared c ON c.file_name = r.file_name
"""

STORE_DAY_REVENUE_SQL = BASE_SQL + r"""
, files AS (
  SELECT file_name,
         COALESCE(sender, NULLIF(regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_([^_.]+)(_resend)?\.txt$', 1), '')) AS store,
         CAST(TRY_STRPTIME(NULLIF(regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_([^_.]+)(_resend)?\.txt$', 2), ''), '%Y%m%d') AS DATE) AS business_day
  FROM landed_files WHERE feed = 'sales'
), kept AS (
  SELECT * FROM files f
  WHERE business_day IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM landed_files r
    WHERE r.feed = 'sales' AND r.size_bytes > 0 AND regexp_matches(r.file_name, '_resend\.txt$')
      AND regexp_replace(r.file_name, '_resend\.txt$', '.txt') = f.file_name)
), once AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, sale_id, amount FROM parsed WHERE amount > 0
), per_file AS (
  SELECT file_name, SUM(amount) AS total, COUNT(sale_id) AS n FROM once GROUP BY file_name
), grouped AS (
  SELECT k.store, k.business_day, COUNT(*) AS file_count,
         COALESCE(SUM(p.total), 0) AS total, COALESCE(SUM(p.n), 0) AS n
  FROM kept k LEFT JOIN per_file p USING (file_name)
  GROUP BY k.store, k.business_day
)
SELECT store, business_day, CAST(file_count AS BIGINT) AS file_count, CAST(total AS DOUBLE) AS total_amount,
       CAST(n AS BIGINT) AS sale_count,
       CAST((2 * CAST(total * 100 AS HUGEINT) + n) // NULLIF(2 * n, 0) AS DOUBLE) / 100 AS avg_ticket
FROM grouped
"""

BOUGHT_TOGETHER_SQL = BASE_SQL + """
, bought AS (
  SELECT DISTINCT customer_id, product_id FROM valid
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND customer_id <> 1
), buyers AS (
  SELECT product_id, COUNT(*) AS n FROM bought GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
), ranked AS (
  SELECT p.product_id, p.other_product_id, shared_buyers, CAST(shared_buyers AS DOUBLE) / n AS affinity,
         ROW_NUMBER() OVER (PARTITION BY p.product_id
           ORDER BY CAST(shared_buyers AS DOUBLE) / n DESC, shared_buyers DESC, p.other_product_id) AS position
  FROM pairs p JOIN buyers b ON b.product_id = p.other_product_id
)
SELECT product_id, CAST(position AS INT) AS position, other_product_id, shared_buyers, affinity
FROM ranked WHERE position <= 10
"""

CUSTOMER_RETENTION_SQL = BASE_SQL + """
, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS active_month
  FROM valid WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, MIN(active_month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_month, COUNT(*) AS n FROM cohorts GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INT) AS months_later,
       COUNT(*) AS customer_count,
       CAST((2000 * COUNT(*) + ANY_VALUE(n)) // (2 * ANY_VALUE(n)) AS DOUBLE) / 10 AS retained_pct
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
"""

REVENUE_RESTATEMENT_SQL = BASE_SQL + """
, added AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, SUM(amount) AS added
  FROM parsed JOIN landed_files USING (file_name) WHERE amount > 0 GROUP BY 1, 2
)
SELECT a.sale_month, a.landed_month, CAST(a.added AS DOUBLE) AS added_amount,
       (SELECT CAST(SUM(b.added) AS DOUBLE) FROM added b
        WHERE b.sale_month IS NOT DISTINCT FROM a.sale_month AND b.landed_month <= a.landed_month) AS known_amount
FROM added a
"""

MISSING_STORE_DAYS_SQL = r"""
WITH delivered AS (
  SELECT DISTINCT regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_.*\.txt$', 1) AS store,
         CAST(strptime(regexp_extract(file_name, '^sales_([^_]+)_([0-9]{8})_.*\.txt$', 2), '%Y%m%d') AS DATE) AS day
  FROM landed_files WHERE feed = 'sales'
), missing AS (
  SELECT f.store, CAST(c.day AS DATE) AS day
  FROM (SELECT store, MIN(day) AS first FROM delivered GROUP BY 1) f,
       (SELECT UNNEST(generate_series((SELECT MIN(day) FROM delivered), (SELECT MAX(day) FROM delivered), INTERVAL 1 DAY)) AS day) c
  WHERE c.day > f.first AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.store = f.store AND d.day = CAST(c.day AS DATE))
), runs AS (
  SELECT store, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY store ORDER BY day) AS INT) AS run FROM missing
)
SELECT store, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INT) AS day_count FROM runs GROUP BY store, run
"""

CUSTOMER_HISTORY_SQL = BASE_SQL + """
, states AS (
  SELECT customer_id, name, birth_date, email, landed_at,
         ROW_NUMBER() OVER (PARTITION BY customer_id, landed_at ORDER BY file_name DESC, row_no DESC) AS place
  FROM customers JOIN landed_files USING (file_name) WHERE customer_id IS NOT NULL
), starts AS (
  SELECT *, name IS DISTINCT FROM LAG(name) OVER w OR birth_date IS DISTINCT FROM LAG(birth_date) OVER w
            OR email IS DISTINCT FROM LAG(email) OVER w OR ROW_NUMBER() OVER w = 1 AS fresh
  FROM states WHERE place = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, name, birth_date, email, landed_at AS valid_from,
       LEAD(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM starts WHERE fresh
"""

ORPHAN_RECHECK_SQL = BASE_SQL + """
, arrived AS (
  SELECT customer_id, MIN(landed_at) AS arrived_at
  FROM customers JOIN landed_files USING (file_name) WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT p.file_name, p.line_no, p.sale_id, p.customer_id, p.product_id, CAST(p.amount AS DOUBLE) AS amount,
       p.sale_date, a.arrived_at AS released_at
FROM parsed p JOIN landed_files l USING (file_name) LEFT JOIN arrived a ON a.customer_id = p.customer_id
WHERE a.arrived_at IS NULL OR a.arrived_at > l.landed_at
"""

MISTYPED_CUSTOMER_IDS_SQL = BASE_SQL + r"""
, counted AS (
  SELECT customer_id, regexp_extract(file_name, '^sales_([^_]+)_', 1) AS store, COUNT(*) AS n,
         lpad(CAST(customer_id AS VARCHAR), 10, '0') AS t
  FROM parsed WHERE customer_id BETWEEN 0 AND 9999999999 GROUP BY ALL
), unknown AS (
  SELECT DISTINCT customer_id AS unknown_id, t AS u FROM counted WHERE customer_id NOT IN (SELECT customer_id FROM customer_keys)
), known AS (
  SELECT customer_id AS known_id, lpad(CAST(customer_id AS VARCHAR), 10, '0') AS k
  FROM customer_keys WHERE customer_id BETWEEN 0 AND 9999999999
), near AS (
  SELECT unknown_id, known_id FROM unknown, known
  WHERE hamming(u, k) = 1 OR (hamming(u, k) = 2 AND damerau_levenshtein(u, k) = 1)
)
SELECT unknown_id, known_id, CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS store_sales
FROM near JOIN counted a ON a.customer_id = unknown_id
     LEFT JOIN counted b ON b.customer_id = known_id AND b.store = a.store
GROUP BY 1, 2
"""

SILENT_STORES_SQL = r"""
WITH landings AS (
  SELECT DISTINCT regexp_extract(file_name, '^sales_([^_]+)_', 1) AS store, landed_at FROM landed_files WHERE feed = 'sales'
), spaced AS (
  SELECT *, LEAD(landed_at) OVER (PARTITION BY store ORDER BY landed_at) AS next_at, MAX(landed_at) OVER () AS newest FROM landings
)
SELECT store, landed_at AS last_landed_at, landed_at + INTERVAL 168 HOUR AS alert_at FROM spaced
WHERE newest >= landed_at + INTERVAL 168 HOUR AND (next_at IS NULL OR next_at > landed_at + INTERVAL 168 HOUR)
"""

CUSTOMER_IDENTITIES_SQL = BASE_SQL + r"""
, people AS (
  SELECT DISTINCT customer_id AS id, birth_date AS birth, CASE WHEN email LIKE '%@%' THEN lower(trim(email, ' ')) END AS mail,
         trim(regexp_replace(strip_accents(lower(COALESCE(name, ''))), ' +', ' ', 'g'), ' ') AS name
  FROM customers WHERE customer_id IS NOT NULL
), links AS (
  SELECT a.id AS a, b.id AS b FROM people a JOIN people b ON a.birth = b.birth AND a.id <> b.id
  WHERE a.mail = b.mail OR (a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 2)
  UNION
  SELECT a.id, b.id FROM people a JOIN people b ON a.mail = b.mail AND a.id <> b.id
  WHERE a.name <> '' AND b.name <> '' AND levenshtein(a.name, b.name) <= 2
), reached AS (
  WITH RECURSIVE walk(id, other) AS (
    SELECT DISTINCT id, id FROM people UNION SELECT w.id, l.b FROM walk w JOIN links l ON l.a = w.other
  ) SELECT id, MIN(other) AS person_id, COUNT(*) AS key_count FROM walk GROUP BY 1
)
SELECT id AS customer_id, person_id, key_count FROM reached
"""
