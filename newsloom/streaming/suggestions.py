"""Streaming inference on incoming articles using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions.labels import normalize_category
from newsloom.learning.classifier import ArticleClassifier
from newsloom.operators.parsing import parse_messages
from newsloom.schemas import POSITION_COLUMNS, MESSAGE_POSITION, STRING, record
from newsloom.settings import Source
from newsloom.sources.commits import BatchMark
from newsloom.streaming.consumer import AppendingConsumer


class CategorySuggester(AppendingConsumer):
    """Predicts a category for every well-formed message whose category is missing or unknown."""

    name = "suggest_category"
    schema = record(MESSAGE_POSITION, id=STRING, category=STRING, predicted=STRING)

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, model_path: str
    ):
        super().__init__(spark, source, folder)
        self._model = ArticleClassifier(spark, model_path)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        parsed_df = parse_messages(
            messages_df, ["id", "title", "description", "category"]
        )
        needs_category = (
            col("well_formed") & normalize_category(col("category")).isNull()
        )
        return parsed_df.filter(needs_category).select(
            *POSITION_COLUMNS, "id", "title", "description", "category"
        )

    def store(self, batch_df: DataFrame, mark: BatchMark) -> None:
        super().store(
            self._model.predict(batch_df, *POSITION_COLUMNS, "id", "category"), mark
        )
