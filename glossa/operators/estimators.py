"""pyspark.ml wrappers: a vocabulary encoder (fit on training rows, transform any rows)
and a network classifier model, so fitted vocabularies, neural models and MLlib pipelines
all expose `transform(df)` and share one evaluator."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossa.operators import neural
from glossa.operators import vocab as vocab_ops


class _EncoderParams(HasInputCol, HasOutputCol):
    maxTokens = Param(Params._dummy(), "maxTokens", "vocabulary size including the two reserved ids",
                      typeConverter=TypeConverters.toInt)
    sequenceLength = Param(Params._dummy(), "sequenceLength", "encoded length (truncate, then right-pad)",
                           typeConverter=TypeConverters.toInt)
    keyCol = Param(Params._dummy(), "keyCol", "unique row key", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="ids", maxTokens=20000, sequenceLength=128, keyCol="article_id")


class VocabularyEncoder(Estimator, _EncoderParams):
    """Fits a frequency vocabulary on token arrays (ties by first appearance)."""

    @keyword_only
    def __init__(self, *, inputCol="tokens", outputCol="ids", maxTokens=20000, sequenceLength=128,
                 keyCol="article_id"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "VocabularyEncoderModel":
        vocab = vocab_ops.build_vocab(dataset, self.getOrDefault(self.maxTokens), self.getOrDefault(self.keyCol),
                                      self.getInputCol())
        model = VocabularyEncoderModel(vocab)
        return self._copyValues(model)


class VocabularyEncoderModel(Model, _EncoderParams):
    """Encodes token arrays as fixed-length id arrays with the fitted vocabulary."""

    def __init__(self, vocabulary: DataFrame | None = None):
        super().__init__()
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = self.getOrDefault(self.keyCol)
        enc = vocab_ops.encode_and_pad(dataset, self.vocabulary, self.getOrDefault(self.sequenceLength), key,
                                       self.getInputCol())
        return dataset.join(enc.withColumnRenamed("ids", self.getOutputCol()), key)


class NetworkClassifierModel(Model):
    """A trained CNN or LSTM: adds `logits` and `prediction` (first largest logit)."""

    def __init__(self, params: dict | None = None, key: str = "article_id", ids_col: str = "ids",
                 mask_padding: bool = False):
        super().__init__()
        self.network_params = params
        self.mask_padding = mask_padding
        self.key = key
        self.ids_col = ids_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.select(self.key, F.col(self.ids_col).alias("ids"))
        scored = neural.score(rows, self.network_params, key=self.key, mask_padding=self.mask_padding)
        return dataset.join(scored, self.key)
