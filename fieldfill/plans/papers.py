"""Author category prediction on a paper/author graph, each task at its own cutoff.

History is authorship joined to paper and category. A task row (author,
cutoff) is answered by the author's recency-weighted category mode before
the cutoff, else by the categories of co-authors who have history, else by
the overall mode before the cutoff. History is counted per (author,
category, submission time) before it meets the tasks, so an author's many
tasks never multiply raw authorship rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldfill.functions.text import recency_weight
from fieldfill.operators.modes import mode_table, modes_from_counts
from fieldfill.sources.tables import read_table
from fieldfill.sources.workspace import materialize, output_path

CUTOFF = _dt.datetime(2023, 1, 1)


def distinct_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers once each (rows with the same id are copies)."""
    return read_table(spark, data_dir, "papers").dropDuplicates(["Paper_ID"])


def authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paper_authors").select("Author_ID", "Paper_ID").distinct()


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dated, labelled row per distinct authorship of an existing, categorised paper."""
    papers = distinct_papers(spark, data_dir).select("Paper_ID", "Submission_Date", "Primary_Category_ID")
    cats = read_table(spark, data_dir, "categories").select(
        F.col("Category_ID").alias("Primary_Category_ID"), "Category")
    return (authorships(spark, data_dir).join(papers, "Paper_ID")
            .join(cats, "Primary_Category_ID")
            .select("Author_ID", "Paper_ID", F.col("Category").cast("int"), "Submission_Date"))


def join_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorship to paper to category: one dated, labelled row per authorship."""
    return history(spark, data_dir)


def weighted_mode_at(hist: DataFrame, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Each author's recency-weighted most frequent category before a fixed cutoff."""
    before = hist.where(F.col("Submission_Date") < F.lit(cutoff))
    weighted = before.withColumn("_w", recency_weight("Submission_Date", cutoff))
    return mode_table(weighted, ["Author_ID"], "Category", weight="_w").select(
        "Author_ID", F.col("value").cast("int").alias("Category"), F.col("support").alias("weight"))


def weighted_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's recency-weighted most frequent category before 2023."""
    return weighted_mode_at(history(spark, data_dir))


def task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task rows once each; a row's cutoff is its own date."""
    return read_table(spark, data_dir, "author_tasks").dropDuplicates(["Author_ID", "date"])


def counts_before(points: DataFrame, hist: DataFrame) -> DataFrame:
    """``points`` (with Author_ID and ``_ts``) per Category, with ``_c``, the author's history rows of it before ``_ts``.

    One window per (author, category), ordered by time over the author's
    counted history and the points, gives every count as a running sum, so no history
    row is ever paired with a point: the work is linear in both.
    """
    timed = (hist.groupBy("Author_ID", "Category", F.col("Submission_Date").alias("_ts"))
             .agg(F.count(F.lit(1)).alias("_n")))
    markers = (points.join(timed.select("Author_ID", "Category").distinct(), "Author_ID")
               .withColumn("_n", F.lit(0)).withColumn("_mark", F.lit(1)))
    events = timed.withColumn("_mark", F.lit(0)).unionByName(markers, allowMissingColumns=True)
    # A marker sorts before history at the same instant, so only rows strictly before it count.
    upto = Window.partitionBy("Author_ID", "Category").orderBy(F.col("_ts"), F.col("_mark").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("_c", F.sum("_n").over(upto)).where(F.col("_mark") == 1).drop("_n", "_mark", "_ts")


def own_modes(tasks: DataFrame, hist: DataFrame) -> DataFrame:
    """(Author_ID, date, Category, weight): weighted mode of the author's history before each task date.

    With the stepwise recency weights (4, 3, 2 within one, two, three
    calendar years, else 1), an author's weight for a category before date d
    is 4 C(d) - C(d - 1y) - C(d - 2y) - C(d - 3y), where C(x) counts that
    author's rows of that category strictly before x (:func:`counts_before`).
    """
    points = tasks.select("Author_ID", "date").distinct().select(
        "Author_ID", "date", F.posexplode(F.array(*[
            F.timestamp_add("YEAR", F.lit(-y), F.col("date").cast("timestamp_ntz")) for y in range(4)
        ])).alias("_k", "_ts"))
    weights = counts_before(points, hist).groupBy("Author_ID", "date", "Category").agg(
        (F.lit(4) * F.sum(F.when(F.col("_k") == 0, F.col("_c")))
         - F.sum(F.when(F.col("_k") > 0, F.col("_c")))).cast("long").alias("_w"))
    best = modes_from_counts(weights.where(F.col("_w") > 0), ["Author_ID", "date"], "Category", count="_w")
    return best.select("Author_ID", "date", F.col("value").cast("int").alias("Category"),
                       F.col("support").alias("weight"))


def overall_modes(tasks: DataFrame, hist: DataFrame) -> DataFrame:
    """(date, Category): unweighted mode of all history before each distinct task date; dates without any are left out.

    A category's count only grows, so the leading category at any time is that of the largest running count so far,
    ties to the smallest label. Running counts and running maxima are taken within each calendar day and carried
    over from day to day, so no task holds more than a day of history and cutoffs, or a row per day.
    """
    before = (Window.unboundedPreceding, -1)
    timed = (hist.groupBy("Category", F.col("Submission_Date").alias("_ts"))
             .agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", F.to_date("_ts")))
    carried = timed.groupBy("Category", "_day").agg(F.sum("_n").alias("_n")).select(
        "Category", "_day", F.coalesce(F.sum("_n").over(Window.partitionBy("Category").orderBy("_day").rowsBetween(*before)),
                                       F.lit(0)).alias("_carried"))
    count = F.col("_carried") + F.sum("_n").over(Window.partitionBy("Category", "_day").orderBy("_ts"))
    events = timed.join(carried, ["Category", "_day"]).select(
        "_day", "_ts", F.struct(count.alias("n"), (-F.col("Category")).alias("label")).alias("_lead"))
    cutoffs = tasks.select("date").distinct().select("date", F.col("date").alias("_ts"), F.to_date("date").alias("_day"))
    points = events.unionByName(cutoffs, allowMissingColumns=True)
    leads = points.groupBy("_day").agg(F.max("_lead").alias("_lead")).select(
        "_day", F.max("_lead").over(Window.orderBy("_day").rowsBetween(*before)).alias("_earlier"))
    # A cutoff sorts before history at the same instant, so only rows strictly before it count.
    within = Window.partitionBy("_day").orderBy("_ts", F.col("date").isNull()).rowsBetween(*before)
    led = (points.withColumn("_today", F.max("_lead").over(within)).where("date is not null").join(leads, "_day")
           .select("date", F.greatest("_today", "_earlier").alias("_lead")))
    return led.where("_lead is not null").select("date", (-F.col("_lead.label")).cast("int").alias("Category"))


def point_in_time_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task author's category from own history before the task date, else the overall mode then."""
    tasks, hist = task_rows(spark, data_dir), history(spark, data_dir)
    own = own_modes(tasks, hist).select("Author_ID", "date", F.col("Category").alias("_own"))
    overall = overall_modes(tasks, hist).select("date", F.col("Category").alias("_all"))
    out = tasks.join(own, ["Author_ID", "date"], "left").join(overall, "date", "left")
    return out.select("Author_ID", "date", F.col("Category").alias("actual"),
                      F.coalesce("_own", "_all").alias("prediction"),
                      F.when(F.col("_own").isNotNull(), "own").otherwise("default").alias("source"))


def dated_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authorships of existing papers with their submission time, whatever the category."""
    papers = distinct_papers(spark, data_dir).select("Paper_ID", "Submission_Date")
    return authorships(spark, data_dir).join(papers, "Paper_ID")


def cooccurrence_pairs(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Distinct ordered pairs of different co-authors of papers before the cutoff, with shared papers.

    The output is every pair of authors of each paper by definition; the
    paper is the join key. The authorships are stored first, so that adaptive
    execution can split papers with very many authors.
    """
    a = materialize(dated_papers(spark, data_dir).where(F.col("Submission_Date") < F.lit(cutoff))
                    .select("Paper_ID", "Author_ID"), "authorships")
    pairs = (a.select("Paper_ID", F.col("Author_ID").alias("src"))
             .join(a.select("Paper_ID", F.col("Author_ID").alias("dst")), "Paper_ID")
             .where(F.col("src") != F.col("dst")))
    # Authorships are distinct and papers appear once, so each (paper, src, dst)
    # occurs once and a plain count is the number of shared papers.
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("papers"))


def without_history(tasks: DataFrame, hist: DataFrame) -> DataFrame:
    """(Author_ID, date) of the task rows whose author has no history before the date."""
    first = hist.groupBy("Author_ID").agg(F.min("Submission_Date").alias("_first"))
    return (tasks.select("Author_ID", "date").distinct().join(first, "Author_ID", "left")
            .where(F.col("_first").isNull() | (F.col("_first") >= F.col("date"))).select("Author_ID", "date"))


def cold_start(tasks: DataFrame, hist: DataFrame, dated: DataFrame) -> DataFrame:
    """Task rows whose author has no history before the date, with whether a co-author exists then."""
    cold = without_history(tasks, hist)
    edges = coauthor_edges(cold, dated)
    with_co = edges.select("Author_ID", "date").distinct().withColumn("has_coauthor", F.lit(True))
    return cold.join(with_co, ["Author_ID", "date"], "left").select(
        "Author_ID", "date", F.coalesce("has_coauthor", F.lit(False)).alias("has_coauthor"))


def coauthor_edges(cold: DataFrame, dated: DataFrame) -> DataFrame:
    """(Author_ID, date, neighbour): co-authors of papers before each cold-start task date.

    Only the cold-start authors' own papers are expanded, never all pairs
    of the graph.
    """
    mine = (cold.join(dated, "Author_ID").where(F.col("Submission_Date") < F.col("date"))
            .select("Author_ID", "date", "Paper_ID"))
    others = dated.select("Paper_ID", F.col("Author_ID").alias("neighbour"), F.col("Submission_Date").alias("_ts"))
    return (mine.join(others, "Paper_ID").where(F.col("neighbour") != F.col("Author_ID"))
            .select("Author_ID", "date", "neighbour").distinct())


def cold_start_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task authors without labelled history before their cutoff, and whether they had co-authors then."""
    return cold_start(task_rows(spark, data_dir), history(spark, data_dir), dated_papers(spark, data_dir))


def neighbour_votes(tasks: DataFrame, hist: DataFrame, dated: DataFrame) -> DataFrame:
    """(Author_ID, date, Category, votes, neighbours) for cold-start task rows with at least one vote."""
    edges = materialize(coauthor_edges(without_history(tasks, hist), dated), "coauthors")
    # A neighbour's own mode before a date does not depend on who asks, so it is
    # found once per distinct (neighbour, date).
    asked = edges.select(F.col("neighbour").alias("Author_ID"), "date", F.col("date").cast("timestamp_ntz").alias("_ts")).distinct()
    nb_modes = modes_from_counts(counts_before(asked, hist).where("_c > 0"), ["Author_ID", "date"], "Category", count="_c") \
        .withColumnRenamed("Author_ID", "neighbour")
    votes = (edges.join(nb_modes, ["neighbour", "date"])
             .groupBy("Author_ID", "date", "value").agg(F.count(F.lit(1)).alias("_n")))
    best = modes_from_counts(votes, ["Author_ID", "date"], "value")
    return best.select("Author_ID", "date", F.col("value").cast("int").alias("Category"),
                       F.col("support").alias("votes"), F.col("total").alias("neighbours"))


def neighbor_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """For cold-start task authors, the most common own category among their co-authors."""
    return neighbour_votes(task_rows(spark, data_dir), history(spark, data_dir), dated_papers(spark, data_dir))


def predict_author_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own weighted history, else co-authors' categories, else the overall mode; lookups are saved."""
    tasks, hist, dated = task_rows(spark, data_dir), history(spark, data_dir), dated_papers(spark, data_dir)
    out = output_path(spark, "author_category_lookups")
    own_modes(tasks, hist).write.parquet(f"{out}/level1_own")
    neighbour_votes(tasks, hist, dated).write.parquet(f"{out}/level2_coauthors")
    overall_modes(tasks, hist).write.parquet(f"{out}/level3_overall")
    own = spark.read.parquet(f"{out}/level1_own").select("Author_ID", "date", F.col("Category").alias("_l1"))
    nb = spark.read.parquet(f"{out}/level2_coauthors").select("Author_ID", "date", F.col("Category").alias("_l2"))
    overall = spark.read.parquet(f"{out}/level3_overall").select("date", F.col("Category").alias("_l3"))
    scored = (tasks.join(own, ["Author_ID", "date"], "left").join(nb, ["Author_ID", "date"], "left")
              .join(overall, "date", "left"))
    level = F.when(F.col("_l1").isNotNull(), 1).when(F.col("_l2").isNotNull(), 2).otherwise(3)
    return scored.select("Author_ID", "date", F.col("Category").alias("actual"),
                         F.coalesce("_l1", "_l2", "_l3").alias("prediction"), level.cast("int").alias("hit_level"))


def fill_categories(papers: DataFrame, authors: DataFrame, hist: DataFrame) -> DataFrame:
    """Category of each of ``papers`` (Paper_ID, date) from what its authors wrote before.

    Every author with history before the paper's date votes once, with the recency-weighted mode of that
    history. A paper without votes takes the overall mode before its date, or NULL if there is no history yet.
    """
    asked = materialize(papers.join(authors, "Paper_ID").select("Paper_ID", "Author_ID", "date"), "asked_authors")
    own = own_modes(asked, hist).select("Author_ID", "date", "Category")
    votes = asked.join(own, ["Author_ID", "date"]).groupBy("Paper_ID", "Category").agg(F.count(F.lit(1)).alias("_n"))
    voted = materialize(modes_from_counts(votes, ["Paper_ID"], "Category"), "paper_votes")
    silent = papers.join(voted, "Paper_ID", "left_anti")
    default = silent.join(overall_modes(silent, hist), "date", "left").select(
        "Paper_ID", F.col("Category").cast("int").alias("Category"), F.lit(0).cast("long").alias("votes"),
        F.lit(0).cast("long").alias("voters"), F.lit("default").alias("source"))
    return voted.select("Paper_ID", F.col("value").cast("int").alias("Category"), F.col("support").alias("votes"),
                        F.col("total").alias("voters"), F.lit("authors").alias("source")).unionByName(default)


def fill_paper_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers without a known category, each given the one that its authors' earlier papers suggest."""
    known = read_table(spark, data_dir, "categories").select(F.col("Category_ID").alias("Primary_Category_ID"))
    papers = (distinct_papers(spark, data_dir).join(known, "Primary_Category_ID", "left_anti")
              .select("Paper_ID", F.col("Submission_Date").alias("date")))
    return fill_categories(papers, authorships(spark, data_dir), history(spark, data_dir))
