"""Words that set negative reviews apart, per product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.text import strip_accents
from souk.functions.values import decimal_or_null

NEGATIVE_UP_TO = 2


def terms_of(message: Column) -> Column:
    """The different words of a text: unbroken runs of letters, in lower case without accents."""
    return F.array_distinct(F.regexp_extract_all(strip_accents(F.lower(message)), F.lit(r"(\p{L}+)"), F.lit(1)))


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, product_category_name``: the different categories of each order's known products."""
    bought = items.where("order_id IS NOT NULL").select("order_id", "product_id").distinct()
    return bought.join(products.select("product_id", "product_category_name"), "product_id").drop("product_id").distinct()


def review_complaint_terms(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """How often each word of a category's negative reviews occurs in them and in all of its reviews.

    Reviews with a readable score and a message count, once for every category in their order;
    a score of at most 2 is negative. One row per category and word of a negative review:
    ``negative_with_term, reviews_with_term, negative_reviews, category_reviews`` and ``lift``,
    the word's share of negative reviews over its share of all. Each word counts once per review,
    and none is left out. Words are spread over tasks before they are counted, so a category that
    most reviews belong to is no one task's work.
    """
    written = reviews.select(
        "order_id",
        (decimal_or_null("review_score") <= NEGATIVE_UP_TO).alias("negative"),
        F.col("review_comment_message").alias("message"),
    ).where("negative IS NOT NULL AND message IS NOT NULL")
    placed = written.withColumn("terms", terms_of(F.col("message"))).drop("message").join(
        order_categories(items, products), "order_id"
    )

    def counted(rows: DataFrame, *keys: str, negative: str, all_reviews: str) -> DataFrame:
        return rows.groupBy("product_category_name", *keys).agg(
            F.count_if("negative").alias(negative), F.count(F.lit(1)).alias(all_reviews)
        )

    words = placed.select("product_category_name", "negative", F.explode("terms").alias("term"))
    by_term = counted(words, "term", negative="negative_with_term", all_reviews="reviews_with_term")
    by_category = counted(placed, negative="negative_reviews", all_reviews="category_reviews")
    share_of_negative = F.col("negative_with_term") / F.col("negative_reviews")
    return (
        by_term.where("negative_with_term > 0")
        .join(by_category, "product_category_name")
        .select(
            "product_category_name", "term", "negative_with_term", "reviews_with_term", "negative_reviews",
            "category_reviews",
            (share_of_negative / (F.col("reviews_with_term") / F.col("category_reviews"))).alias("lift"),
        )
    )
