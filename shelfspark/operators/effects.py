"""Fair scores: what each group adds to a vote once the voters' habits are taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir


def book_effects(votes: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """``votes(user_id, book_id, error)`` -> ``(book_id, n_votes, effect)``.

    One number per user and one per book (``effect``) are chosen so that the squares of
    ``error - user - book``, plus ``penalty`` times the squares of all numbers, add up to
    the least total. Best numbers for the users follow from those of the books, which
    leaves one linear equation per book; conjugate gradients solve them, each step
    one pass from books to users and back. In every equation the book's own factor exceeds
    all others together by ``penalty`` at least, so no effect is further from its exact value
    than the largest remaining error divided by ``penalty``. That ends the steps.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    votes = votes.select("user_id", "book_id", "error").checkpoint()
    n = F.count(F.lit(1))

    def through_users(values: DataFrame, value: str) -> DataFrame:
        """Per book, the sum over its voters of each voter's shrunken total of ``value``."""
        users = values.groupBy("user_id").agg((F.sum(value) / (n + penalty)).alias("by_user"))
        return votes.join(users, "user_id").groupBy("book_id").agg(F.sum("by_user").alias("by_users"))

    books = votes.groupBy("book_id").agg(n.alias("n_votes"), F.sum("error").alias("total"))
    scale = F.col("n_votes") + penalty
    state = (books.join(through_users(votes, "error"), "book_id")
             .select("book_id", "n_votes", F.lit(0.0).alias("effect"), (F.col("total") - F.col("by_users")).alias("left"))
             .withColumn("step", F.col("left") / scale))
    while True:
        state = state.checkpoint()
        stepped = votes.join(state.select("book_id", "step"), "book_id")
        moved = (state.join(through_users(stepped, "step"), "book_id")
                 .withColumn("change", scale * F.col("step") - F.col("by_users")).drop("by_users").checkpoint())
        largest, size, along, mixed, square = moved.agg(
            F.max(F.abs("left")), F.sum(F.col("left")**2 / scale), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("left") * F.col("change") / scale), F.sum(F.col("change")**2 / scale)).first()
        if not largest or largest <= penalty * tolerance:
            return state.select("book_id", "n_votes", "effect")
        length = size / along
        turn = max(0.0, 1 - 2 * length * mixed / size + length * length * square / size)
        left = F.col("left") - length * F.col("change")
        state = moved.select("book_id", "n_votes", (F.col("effect") + length * F.col("step")).alias("effect"),
                             left.alias("left"), (left / scale + turn * F.col("step")).alias("step"))
