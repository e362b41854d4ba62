"""The book and evaluation jobs restated in plain SQL (DuckDB dialect).

Source order is the scan order of the table (DuckDB keeps insertion order),
numbered with ``row_number() OVER ()``.
"""

# The genre mapping as a lookup table, in the same order as the job's mapping.
GENRE_VALUES = """(VALUES
  ('Novela negra, intriga, terror', 'Novela negra'), ('Novela Negra, Intriga, Terror', 'Novela negra'),
  ('novela negra', 'Novela negra'), ('Histórica Y Aventuras', 'Histórica y aventuras'),
  ('histórica y aventuras', 'Histórica y aventuras'), ('Biografiás, Memorias', 'Biografías, Memorias'),
  ('Biografías', 'Biografías, Memorias'), ('Clasicos de la literatura', 'Clásicos de la literatura'),
  ('Poesía, teatro', 'Poesía, Teatro'), ('Poesía', 'Poesía, Teatro'), ('Ensayo', 'Estudios y ensayos'),
  ('varios', 'Varios'), ('Romántica, Erótica', 'Romántica, erótica'), ('Economía financiera', 'Economía')
) AS genre_map(src, dst)"""

FIRST_BOOKS = """
first_books AS (
  SELECT * EXCLUDE (pos, k) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_libro ORDER BY pos) AS k
    FROM (SELECT *, row_number() OVER () AS pos FROM books))
  WHERE k = 1)"""

DEDUPE_BOOKS_SQL = f"""
WITH {FIRST_BOOKS}
SELECT id_libro, titulo, autor, genero, editorial, anio_edicion, rating_value, rating_count FROM first_books
"""

RECODE_GENRES_SQL = f"""
SELECT b.id_libro, b.genero, coalesce(g.dst, b.genero) AS generolit
FROM books b LEFT JOIN {GENRE_VALUES} ON b.genero = g.src
""".replace("AS genre_map(src, dst)", "AS g(src, dst)")

GENRE_LEVEL_CODES_SQL = f"""
WITH r AS (SELECT coalesce(coalesce(g.dst, b.genero), 'generolit_desconocido') AS generolit
           FROM books b LEFT JOIN {GENRE_VALUES.replace("AS genre_map(src, dst)", "AS g(src, dst)")} ON b.genero = g.src)
SELECT generolit, CAST(row_number() OVER (ORDER BY generolit) - 1 AS INTEGER) AS code, n
FROM (SELECT generolit, count(*) AS n FROM r GROUP BY generolit)
"""

CLEAN_READER_BIRTH_YEARS_SQL = """
WITH r AS (SELECT id_lector, CASE WHEN nacimiento = 1910 THEN NULL ELSE nacimiento END AS y FROM readers)
SELECT id_lector, CAST(coalesce(y, (SELECT median(y) FROM r)) AS DOUBLE) AS nacimiento FROM r
"""

COERCE_BOOK_NUMBERS_SQL = r"""
WITH p AS (
  SELECT id_libro, rating_value,
         CASE WHEN regexp_full_match(trim(anio_edicion), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(anio_edicion) AS DOUBLE) END AS anio
  FROM books)
SELECT id_libro, coalesce(anio, (SELECT median(anio) FROM p)) AS anio,
       coalesce(rating_value, (SELECT avg(rating_value) FROM p)) AS rating_value
FROM p
"""

PAIR_IDS_SQL = "SELECT CAST(id_lector AS VARCHAR) || '--' || id_libro AS id, id_lector, id_libro FROM ratings_pending"

LOWERCASE_BOOK_TEXT_SQL = """
SELECT id_libro, lower(titulo) AS titulo_low, lower(autor) AS autor_low, lower(editorial) AS editorial_low FROM books
"""

RATING_STAR_JOIN_SQL = f"""
WITH {FIRST_BOOKS}
SELECT r.id_lector, r.id_libro, r.label, d.genero AS reader_genero, d.nacimiento, b.titulo, b.autor,
       b.genero AS generolit, b.editorial, b.rating_value
FROM ratings r LEFT JOIN readers d ON r.id_lector = d.id_lector LEFT JOIN first_books b ON r.id_libro = b.id_libro
"""

RESTRICT_TO_PENDING_READERS_SQL = """
SELECT id_lector, id_libro, label FROM ratings WHERE id_lector IN (SELECT id_lector FROM ratings_pending)
"""

READER_KEY_OVERLAP_SQL = """
WITH t AS (SELECT id_lector, count(*) AS train_rows FROM ratings GROUP BY id_lector),
     p AS (SELECT id_lector, count(*) AS test_rows FROM ratings_pending GROUP BY id_lector)
SELECT coalesce(t.id_lector, p.id_lector) AS id_lector,
       CASE WHEN t.id_lector IS NOT NULL AND p.id_lector IS NOT NULL THEN 'both'
            WHEN t.id_lector IS NOT NULL THEN 'train_only' ELSE 'test_only' END AS side,
       coalesce(t.train_rows, 0) AS train_rows, coalesce(p.test_rows, 0) AS test_rows
FROM t FULL OUTER JOIN p ON t.id_lector = p.id_lector
"""

# Training ratings with the recoded genre of the book's first entry.
_GENRE_ROWS = f"""
WITH {FIRST_BOOKS},
genre_rows AS (
  SELECT r.*, coalesce(g.dst, b.genero) AS generolit
  FROM ratings r LEFT JOIN first_books b ON r.id_libro = b.id_libro
  LEFT JOIN {GENRE_VALUES.replace("AS genre_map(src, dst)", "AS g(src, dst)")} ON b.genero = g.src)"""

LABEL_AFFINITY_ENCODING_SQL = f"""
{_GENRE_ROWS},
totals AS (SELECT id_lector, count(*) AS total FROM genre_rows GROUP BY id_lector),
pairs AS (SELECT id_lector, generolit, count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label = 0) AS neg, count(*) AS n
          FROM genre_rows WHERE generolit IS NOT NULL GROUP BY ALL)
SELECT p.id_lector, p.generolit, p.pos, p.neg, p.n, t.total, (p.pos - p.neg) * p.n / t.total AS affinity
FROM pairs p JOIN totals t USING (id_lector)
"""

LABEL_RATE_ENCODING_SQL = f"""
{_GENRE_ROWS},
rates AS (SELECT id_lector, generolit, count(*) AS rows, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS rate
          FROM genre_rows WHERE id_lector IS NOT NULL AND generolit IS NOT NULL GROUP BY ALL)
SELECT 'key' AS key_kind, id_lector, generolit, rows, rate FROM rates
UNION ALL
SELECT 'fill', NULL, NULL, sum(rows), sum(rate * rows) / sum(rows) FROM rates
"""

READER_GENRE_RATE_PROFILE_SQL = f"""
{_GENRE_ROWS},
rates AS (SELECT id_lector, generolit, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS rate
          FROM genre_rows WHERE generolit IS NOT NULL GROUP BY ALL),
readers_ AS (SELECT DISTINCT id_lector FROM genre_rows),
levels AS (SELECT DISTINCT generolit FROM genre_rows WHERE generolit IS NOT NULL)
SELECT r.id_lector, l.generolit, coalesce(x.rate, 0.0) AS rate
FROM readers_ r CROSS JOIN levels l LEFT JOIN rates x ON x.id_lector = r.id_lector AND x.generolit = l.generolit
"""

TOP_TITLES_SQL = f"""
WITH {FIRST_BOOKS},
t AS (SELECT lower(b.titulo) AS titulo_low FROM ratings r LEFT JOIN first_books b ON r.id_libro = b.id_libro)
SELECT titulo_low, rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT titulo_low, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, titulo_low) AS rank
  FROM t WHERE titulo_low IS NOT NULL GROUP BY titulo_low)
WHERE rank <= 1500
"""

# ---------------------------------------------------------------- evaluation

SCORED_RATINGS = f"""
WITH {FIRST_BOOKS},
scored AS (SELECT r.id_lector, r.id_libro, r.label, b.rating_value / 5.0 AS prob
           FROM ratings r JOIN first_books b ON r.id_libro = b.id_libro WHERE b.rating_value IS NOT NULL)"""

APPLY_THRESHOLD_SQL = f"""
{SCORED_RATINGS}
SELECT id_lector, id_libro, label, prob, CAST(prob >= 0.7 AS INTEGER) AS predicted FROM scored
"""

CONFUSION_MATRIX_SQL = f"""
{SCORED_RATINGS},
p AS (SELECT label, CAST(prob >= 0.7 AS INTEGER) AS predicted FROM scored),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS g(label, predicted)),
cells AS (SELECT g.label, g.predicted, count(p.label) AS n FROM grid g
          LEFT JOIN p ON p.label = g.label AND p.predicted = g.predicted GROUP BY g.label, g.predicted)
SELECT label, predicted, n, n / sum(n) OVER () AS table_share,
       CASE WHEN sum(n) OVER (PARTITION BY label) > 0 THEN n / sum(n) OVER (PARTITION BY label) END AS row_share
FROM cells
"""

CLASSIFICATION_METRICS_SQL = f"""
{SCORED_RATINGS},
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prob >= 0.7) AS tp, count(*) FILTER (WHERE label <> 1 AND prob >= 0.7) AS fp,
             count(*) FILTER (WHERE label <> 1 AND prob < 0.7) AS tn, count(*) FILTER (WHERE label = 1 AND prob < 0.7) AS fn FROM scored)
SELECT (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 THEN NULL WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2.0 * tp + fp + fn) END AS f1
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
{SCORED_RATINGS},
t AS (SELECT i / 100.0 AS threshold FROM range(10, 96) AS r(i)),
c AS (SELECT t.threshold,
             count(*) FILTER (WHERE s.label = 1 AND s.prob >= t.threshold) AS tp,
             count(*) FILTER (WHERE s.label <> 1 AND s.prob >= t.threshold) AS fp,
             count(*) FILTER (WHERE s.label <> 1 AND s.prob < t.threshold) AS tn,
             count(*) FILTER (WHERE s.label = 1 AND s.prob < t.threshold) AS fn
      FROM t, scored s GROUP BY t.threshold)
SELECT threshold, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision
FROM c
"""

ROC_AUC_SQL = f"""
{SCORED_RATINGS},
r AS (SELECT label, (rank() OVER (ORDER BY prob)) - 1 + (count(*) OVER (PARTITION BY prob) + 1) / 2.0 AS mid FROM scored),
s AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS q,
             sum(mid) FILTER (WHERE label = 1) AS rs FROM r)
SELECT p AS positives, q AS negatives, CASE WHEN p > 0 AND q > 0 THEN (rs - p * (p + 1) / 2.0) / (p * q) END AS auc FROM s
"""

ROC_CURVE_SQL = f"""
{SCORED_RATINGS},
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS q FROM scored),
pts AS (SELECT DISTINCT prob AS threshold FROM scored),
c AS (SELECT t.threshold, count(*) FILTER (WHERE s.label = 1 AND s.prob >= t.threshold) AS tp,
             count(*) FILTER (WHERE s.label <> 1 AND s.prob >= t.threshold) AS fp
      FROM pts t, scored s GROUP BY t.threshold)
SELECT threshold, CASE WHEN q > 0 THEN fp / q END AS fpr, CASE WHEN p > 0 THEN tp / p END AS tpr,
       (fp + (p - tp)) / (p + q) AS error FROM c, tot
UNION ALL
SELECT NULL, CASE WHEN q > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END, p / (p + q) FROM tot
"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT label, count(*) AS rows FROM ratings GROUP BY label)
SELECT label, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""
