"""Jobs over readers' like/dislike labels for books.

Building blocks: the catalogue reduced to its first entry per book, typed
and recoded; training rows widened by a star join; and the label features
of the preference model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.functions.columns import composite_key, parse_number, recode
from baldosa.operators import clean as C
from baldosa.operators import describe as D
from baldosa.operators import encode as E
from baldosa.operators.order_stats import exact_quantiles
from baldosa.session import materialize
from baldosa.sources.tables import read_in_source_order, read_table

# One mapping from variant genre spellings to canonical names; no target is
# itself a source, so a single pass is final.
GENRE_MAP = {
    "Novela negra, intriga, terror": "Novela negra",
    "Novela Negra, Intriga, Terror": "Novela negra",
    "novela negra": "Novela negra",
    "Histórica Y Aventuras": "Histórica y aventuras",
    "histórica y aventuras": "Histórica y aventuras",
    "Biografiás, Memorias": "Biografías, Memorias",
    "Biografías": "Biografías, Memorias",
    "Clasicos de la literatura": "Clásicos de la literatura",
    "Poesía, teatro": "Poesía, Teatro",
    "Poesía": "Poesía, Teatro",
    "Ensayo": "Estudios y ensayos",
    "varios": "Varios",
    "Romántica, Erótica": "Romántica, erótica",
    "Economía financiera": "Economía",
}
UNKNOWN_GENRE = "generolit_desconocido"
UNKNOWN_AUTHOR = "autor_desconocido"
BIRTH_YEAR_PLACEHOLDER = 1910


def books_in_order(spark: SparkSession, root: str) -> DataFrame:
    """The book catalogue with each entry's file and row position."""
    return read_in_source_order(spark, root, "books")


def first_books(spark: SparkSession, root: str) -> DataFrame:
    """The first catalogue entry of each id in source order (file, then row)."""
    books = books_in_order(spark, root)
    return C.first_per_key(books, ["id_libro"], ["_file", "_row"])


def dedupe_books(spark: SparkSession, root: str) -> DataFrame:
    """The first catalogue entry of each book id, all its columns unchanged."""
    cols = ["id_libro", "titulo", "autor", "genero", "editorial", "anio_edicion", "rating_value", "rating_count"]
    return first_books(spark, root).select(*cols)


def copy_book_from_donor(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose '<id>-2' duplicate exists take title, author and genre from the first such donor."""
    books = books_in_order(spark, root)
    out = C.copy_from_donor(books, "id_libro", ["titulo", "autor", "genero"], "-2", ("_file", "_row"))
    return out.select("id_libro", "titulo", "autor", "genero")


def clean_readers(readers: DataFrame) -> DataFrame:
    """Birth year 1910 is a placeholder: null it, then fill nulls with the median year."""
    out = C.null_sentinels(readers, "nacimiento", [BIRTH_YEAR_PLACEHOLDER])
    out = out.withColumn("nacimiento", F.col("nacimiento").cast("double"))
    return C.impute_statistic(out, ["nacimiento"], "median")


def clean_reader_birth_years(spark: SparkSession, root: str) -> DataFrame:
    """Birth years with the 1910 placeholder nulled and nulls filled with the median year."""
    return clean_readers(read_table(spark, root, "readers")).select("id_lector", "nacimiento")


def with_book_numbers(books: DataFrame) -> DataFrame:
    """``anio`` parsed from the edition year text (whole-text decimals only), null filled
    with the median; null ``rating_value`` filled with the mean. Statistics over ``books``."""
    out = books.withColumn("anio", parse_number("anio_edicion"))
    out = C.impute_statistic(out, ["anio"], "median")
    return C.impute_statistic(out, ["rating_value"], "mean")


def coerce_book_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Edition year parsed as a number (median-filled) and rating value mean-filled, per entry."""
    return with_book_numbers(read_table(spark, root, "books")).select("id_libro", "anio", "rating_value")


def recode_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's genre and its canonical spelling under one fixed mapping."""
    books = read_table(spark, root, "books")
    return books.select("id_libro", "genero", recode("genero", GENRE_MAP).alias("generolit"))


def decile_labels(df: DataFrame, value: str, out: str, q: int = 10) -> DataFrame:
    """Equal-frequency bins on interpolated quantile edges, duplicate edges dropped.

    Bins are right-closed, the first also holds the minimum; the label is the
    bin's position from '0'. The ``q + 1`` edges are one small aggregate.
    """
    probs = {f"e{i}": i / q for i in range(q + 1)}
    row = exact_quantiles(df, value, probs).first()
    if row is None or row["n"] is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    edges = sorted({row[f"e{i}"] for i in range(q + 1)})
    below = sum(((F.col(value) > F.lit(e)).cast("int") for e in edges[:-1]), F.lit(0))
    label = F.greatest(below - 1, F.lit(0)).cast("string")
    return df.withColumn(out, F.when(F.col(value).isNotNull(), label))


def book_years(spark: SparkSession, root: str) -> DataFrame:
    """First entry per book with ``anio`` (parsed over all entries, median-filled)."""
    books = with_book_numbers(books_in_order(spark, root))
    return C.first_per_key(books, ["id_libro"], ["_file", "_row"])


def edition_year_deciles(spark: SparkSession, root: str) -> DataFrame:
    """First entry per book with its edition year cut into equal-frequency deciles."""
    years = book_years(spark, root).select("id_libro", "anio")
    return decile_labels(years, "anio", "anio_edicion_rango")


def genre_level_codes(spark: SparkSession, root: str) -> DataFrame:
    """Recoded genre levels in binary text order with their 0-based code and entry count."""
    books = read_table(spark, root, "books")
    genres = books.select(F.coalesce(recode("genero", GENRE_MAP), F.lit(UNKNOWN_GENRE)).alias("generolit"))
    counts = genres.groupBy("generolit").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # One row per genre level: the ordering window runs over the level table.
    return counts.select("generolit", (F.row_number().over(Window.orderBy("generolit")) - 1).cast("int").alias("code"), "n")


def pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """The 'reader--book' identifier of each pending pair."""
    pending = read_table(spark, root, "ratings_pending")
    return pending.select(composite_key(["id_lector", "id_libro"]).alias("id"), "id_lector", "id_libro")


def lowercase_book_text(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased title, author and publisher keys of every entry."""
    books = read_table(spark, root, "books")
    return books.select(
        "id_libro",
        F.lower("titulo").alias("titulo_low"),
        F.lower("autor").alias("autor_low"),
        F.lower("editorial").alias("editorial_low"),
    )


def star_join(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings widened with their reader and book (left joins; misses give nulls)."""
    r = readers.select("id_lector", F.col("genero").alias("reader_genero"), "nacimiento")
    b = books.select("id_libro", "titulo", "autor", F.col("genero").alias("generolit"), "editorial", "rating_value")
    return ratings.join(r, "id_lector", "left").join(b, "id_libro", "left")


def rating_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings widened with their reader and the first entry of their book."""
    out = star_join(read_table(spark, root, "ratings"), read_table(spark, root, "readers"), first_books(spark, root))
    return out.select(
        "id_lector", "id_libro", "label", "reader_genero", "nacimiento", "titulo", "autor", "generolit", "editorial", "rating_value"
    )


def restrict_to_pending(ratings: DataFrame, pending: DataFrame) -> DataFrame:
    """Ratings of readers who also have pending pairs."""
    return ratings.join(pending.select("id_lector"), "id_lector", "left_semi")


def restrict_to_pending_readers(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings kept only for readers who also have pairs to predict."""
    out = restrict_to_pending(read_table(spark, root, "ratings"), read_table(spark, root, "ratings_pending"))
    return out.select("id_lector", "id_libro", "label")


def reader_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every reader id tagged as training only, pending only or both, with row counts."""
    train = read_table(spark, root, "ratings").groupBy("id_lector").agg(F.count(F.lit(1)).alias("train_rows"))
    test = read_table(spark, root, "ratings_pending").groupBy("id_lector").agg(F.count(F.lit(1)).alias("test_rows"))
    both = train.join(test, "id_lector", "full_outer").fillna({"train_rows": 0, "test_rows": 0})
    side = F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), "both").when(F.col("train_rows") > 0, "train_only").otherwise(
        "test_only"
    )
    return both.select("id_lector", side.alias("side"), F.col("train_rows").cast("long"), F.col("test_rows").cast("long"))


# ---------------------------------------------------------------- label features


def genre_rows(spark: SparkSession, root: str, table: str = "ratings") -> DataFrame:
    """Rows of ``table`` with the recoded genre of the book's first entry."""
    books = first_books(spark, root).select("id_libro", recode("genero", GENRE_MAP).alias("generolit"))
    return read_table(spark, root, table).join(books, "id_libro", "left")


def text_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with lower-cased title, author and publisher of the first book entry."""
    books = first_books(spark, root).select(
        "id_libro", F.lower("titulo").alias("titulo_low"), F.lower("autor").alias("autor_low"), F.lower("editorial").alias("editorial_low")
    )
    return read_table(spark, root, "ratings").join(books, "id_libro", "left")


def top_titles(spark: SparkSession, root: str, n: int = 1500) -> DataFrame:
    """The n titles with the most training ratings, ranked (ties by text)."""
    rows = text_rows(spark, root)
    return D.top_categories(rows, "titulo_low", n, "rows").select("titulo_low", "rows", "rank")


def label_rate_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Like rate per reader and genre, plus the fill value for unseen keys."""
    train = genre_rows(spark, root)
    rates = E.rate_table(train, ["id_lector", "generolit"])
    fill = rates.agg(
        F.lit("fill").alias("key_kind"),
        F.lit(None).cast("long").alias("id_lector"),
        F.lit(None).cast("string").alias("generolit"),
        F.sum("rows").cast("long").alias("rows"),
        (F.sum(F.col("rate") * F.col("rows")) / F.sum("rows")).alias("rate"),
    )
    keyed = rates.select(F.lit("key").alias("key_kind"), "id_lector", "generolit", "rows", "rate")
    return keyed.unionByName(fill)


def label_affinity_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Like-minus-dislike affinity of each reader for each genre, weighted by the genre's share of the reader's rows."""
    return E.affinity_table(genre_rows(spark, root), "id_lector", "generolit")


def own_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """For each training and pending row, the reader's affinity for that row's genre (0 when unseen)."""
    train = genre_rows(spark, root, "ratings")
    test = genre_rows(spark, root, "ratings_pending")
    aff = E.affinity_table(train, "id_lector", "generolit").select("id_lector", "generolit", F.col("affinity").alias("own_affinity"))
    frames = train.select(F.lit("train").alias("frame"), "id_lector", "id_libro", "generolit").unionByName(
        test.select(F.lit("test").alias("frame"), "id_lector", "id_libro", "generolit")
    )
    return frames.join(aff, ["id_lector", "generolit"], "left").fillna({"own_affinity": 0.0}).select(
        "frame", "id_lector", "id_libro", "generolit", "own_affinity"
    )


def reader_genre_rate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dense reader x genre like-rate profile (0 where the reader has no rows of a genre)."""
    train = genre_rows(spark, root)
    rates = E.rate_table(train, ["id_lector", "generolit"])
    levels = train.where(F.col("generolit").isNotNull()).select("generolit").distinct()
    return E.dense_profile(rates, train, levels, "id_lector", "generolit", "rate")


def reader_top_rate_profile(spark: SparkSession, root: str, n: int = 1500) -> DataFrame:
    """Dense reader x title like-rate profile over the 1500 most rated titles."""
    train = text_rows(spark, root)
    levels = D.top_categories(train, "titulo_low", n).select("titulo_low")
    kept = train.join(F.broadcast(levels), "titulo_low", "left_semi")
    rates = E.rate_table(kept, ["id_lector", "titulo_low"])
    return E.dense_profile(rates, train, levels, "id_lector", "titulo_low", "rate")


def reader_genre_affinity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dense reader x genre affinity profile (0 where absent)."""
    train = genre_rows(spark, root)
    aff = E.affinity_table(train, "id_lector", "generolit")
    levels = train.where(F.col("generolit").isNotNull()).select("generolit").distinct()
    return E.dense_profile(aff, train, levels, "id_lector", "generolit", "affinity")


def capped_affinity(train: DataFrame, column: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Affinity restricted to the ``n`` most frequent levels; N still counts all rows."""
    levels = D.top_categories(train, column, n).select(column)
    return E.affinity_table(train, "id_lector", column, levels=levels), levels


def reader_top_affinity_profile(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """Dense reader x author affinity profile over the 500 most rated authors; N counts all rows."""
    train = text_rows(spark, root)
    aff, levels = capped_affinity(train, "autor_low", n)
    return E.dense_profile(aff, train, levels, "id_lector", "autor_low", "affinity")


def profile_pca_scores(train: DataFrame, readers: DataFrame, column: str, k: int, cap: int | None = None) -> DataFrame:
    """Weighted principal-component scores of readers' affinity profiles over ``column``."""
    if cap is None:
        aff = E.affinity_table(train, "id_lector", column)
    else:
        aff, _ = capped_affinity(train, column, cap)
    weights = train.where(F.col("id_lector").isNotNull()).groupBy("id_lector").agg(F.count(F.lit(1)).alias("N"))
    values = aff.select("id_lector", column, "affinity")
    axes = E.profile_axes(values, weights, "id_lector", column, "affinity", k)
    scores = E.profile_scores(values, axes, readers, "id_lector", column, "affinity")
    named = [F.coalesce(F.get("scores", F.lit(j)), F.lit(0.0)).alias(f"{column}_PC{j + 1}") for j in range(k)]
    return scores.select("id_lector", *named)


def all_readers(spark: SparkSession, root: str) -> DataFrame:
    """Every reader id of the training and pending tables."""
    return read_table(spark, root, "ratings").select("id_lector").unionByName(
        read_table(spark, root, "ratings_pending").select("id_lector")
    ).distinct()


def affinity_profile_pca(spark: SparkSession, root: str) -> DataFrame:
    """First weighted principal-component score of readers' publisher affinity profiles."""
    return profile_pca_scores(text_rows(spark, root), all_readers(spark, root), "editorial_low", 1)


def top_affinity_profile_pca(spark: SparkSession, root: str) -> DataFrame:
    """Two weighted principal-component scores of readers' capped title affinity profiles."""
    return profile_pca_scores(text_rows(spark, root), all_readers(spark, root), "titulo_low", 2, cap=1500)


# Profile fields and how many components each is reduced to.
RATE_COMPONENTS = {"titulo_low": 20, "autor_low": 20, "editorial_low": 10}


def rate_profile_components(spark: SparkSession, root: str) -> DataFrame:
    """Readers' like rates over titles, authors and publishers as a few component scores each.

    A reader weighs its training rows; one without any has an empty profile.
    The components hold all but about a thousandth of the variance that as
    many directions can hold.
    """
    train = materialize(text_rows(spark, root).select("id_lector", "label", *RATE_COMPONENTS))
    weights = train.groupBy("id_lector").agg(F.count(F.lit(1)).alias("N"))
    readers = materialize(all_readers(spark, root))
    parts = []
    for field, k in RATE_COMPONENTS.items():
        rates = E.rate_table(train, ["id_lector", field])
        axes = E.profile_axes(rates, weights, "id_lector", field, "rate", k, tolerance=1e-4)
        scores = E.profile_scores(rates, axes, readers, "id_lector", field, "rate")
        parts.append(scores.select("id_lector", F.lit(field).alias("field"), F.posexplode("scores").alias("component", "score")))
    return reduce(DataFrame.unionByName, parts).withColumn("component", F.col("component") + 1)


# The key sets of the label-count features, each counted for labels 1 and 0.
COUNT_KEYS = [
    ["generolit"],
    ["titulo_low"],
    ["autor_low"],
    ["id_lector", "generolit"],
    ["id_lector", "autor_low"],
    ["id_lector", "editorial_low"],
    ["id_lector", "anio_edicion_rango"],
]


def book_features(spark: SparkSession, root: str, fill_unknown: bool = False) -> DataFrame:
    """First entry per book: recoded genre, lower-cased texts, numbers and year decile."""
    books = book_years(spark, root)
    books = decile_labels(books, "anio", "anio_edicion_rango")
    genre = recode("genero", GENRE_MAP)
    author = F.lower("autor")
    if fill_unknown:
        genre = F.coalesce(genre, F.lit(UNKNOWN_GENRE))
        author = F.coalesce(author, F.lit(UNKNOWN_AUTHOR))
    return books.select(
        "id_libro",
        genre.alias("generolit"),
        F.lower("titulo").alias("titulo_low"),
        author.alias("autor_low"),
        F.lower("editorial").alias("editorial_low"),
        "anio",
        "anio_edicion_rango",
        "rating_value",
    )


def label_count_frame(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and pending rows with the fourteen label-count columns."""
    frames = train.withColumn("frame", F.lit("train")).unionByName(
        test.withColumn("frame", F.lit("test")).withColumn("label", F.lit(None).cast("int"))
    )
    out = frames
    for keys in COUNT_KEYS:
        out = E.encode_label_count(out, train, keys)
    return out


COUNT_COLUMNS = [f"{'_'.join(k)}_{v}" for k in COUNT_KEYS for v in (1, 0)]


def label_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training and pending rows with their label, book columns and label counts."""
    ratings = read_table(spark, root, "ratings")
    pending = read_table(spark, root, "ratings_pending")
    # The book table and training rows feed fourteen count columns: store them once.
    books = materialize(book_features(spark, root))
    train = materialize(restrict_to_pending(ratings, pending).join(books, "id_libro", "left"))
    test = pending.join(books, "id_libro", "left")
    return label_count_frame(train, test)


def label_count_features(spark: SparkSession, root: str) -> DataFrame:
    """Training and pending rows with the fourteen label-count columns of the preference model."""
    return label_count_rows(spark, root).select("frame", "id_lector", "id_libro", *COUNT_COLUMNS)
