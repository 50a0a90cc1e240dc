"""Stop words: terms too common to describe a topic."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.schemas import STOP_WORD
from broadsheet.sources.tables import Table

# Vietnamese function words, followed by news page boilerplate terms.
VIETNAMESE_STOP_WORDS = """
    và của là cho trong với được này đã có một những các để người theo khi từ về như đến không hay nhưng nhiều sau
    trước cũng vào ra lên xuống tại bị do nên thì mà tôi bạn họ chúng ta anh chị
    tin bài viết đọc xem chi tiết thêm mới nhất hôm nay ngày tháng năm
""".split()


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the stop word table at ``path``, or default to the Vietnamese list above plus Spark's English list."""
    if path is not None:
        return Table(spark, path, STOP_WORD).read()
    words = VIETNAMESE_STOP_WORDS + StopWordsRemover.loadDefaultStopWords("english")
    return spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(" ".join(words)), " ")).alias("word")
    )
