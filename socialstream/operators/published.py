"""Published result messages as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialstream.operators.documents import is_subscribed

NUMBER = "[0-9]{1,18}"
HISTOGRAM = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( , {NUMBER}_(1?[0-9]|2[0-3]))+"
RANKING = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( , {NUMBER} , {NUMBER})+"


def parse_results(messages: DataFrame) -> DataFrame:
    """Messages of the stored channels with ``text`` (the body without trailing blanks) and ``window_start``.

    ``window_start`` is null where the body does not follow its channel's format.
    """
    text = F.regexp_replace("body", r"[ \r\n]+\z", "")
    histogram = F.col("channel").isin("query1_24h", "query1_7d")
    label = F.substring_index("text", " , ", 1)
    formed = lambda pattern: F.col("text").rlike(rf"\A{pattern}\z")
    start = F.when(histogram & formed(HISTOGRAM), F.try_to_timestamp(label, F.lit("yyyy-MM-dd"))).when(
        ~histogram & formed(RANKING), F.try_to_timestamp(label, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    )
    return messages.where(is_subscribed("channel")).withColumn("text", text).withColumn("window_start", start)


def newest_results(parsed: DataFrame) -> DataFrame:
    """Entries of the newest message of every window: ``channel, window_start, position, item_id, amount``."""
    newest = parsed.where("window_start is not null").groupBy("channel", "window_start").agg(F.max(F.struct("received_at", "delivery_id", "text")).alias("newest"))
    cells = F.split(F.expr("substring(newest.text, instr(newest.text, ' , ') + 3)"), " , ", -1)
    pairs = F.transform(F.sequence(F.lit(0), F.floor(F.size(cells) / 2).cast("int") - 1), lambda i: F.struct(F.get(cells, 2 * i).alias("item"), F.get(cells, 2 * i + 1).alias("amount")))
    slots = F.transform(cells, lambda c: F.struct(F.substring_index(c, "_", -1).alias("item"), F.substring_index(c, "_", 1).alias("amount")))
    entries = newest.select("channel", "window_start", F.posexplode(F.when(F.col("channel").startswith("query1"), slots).otherwise(pairs)))
    return entries.select(
        "channel", "window_start", (F.col("pos") + 1).alias("position"), F.col("col.item").cast("bigint").alias("item_id"), F.col("col.amount").cast("bigint").alias("amount")
    )
