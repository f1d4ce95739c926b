"""glossa: text classification and error analysis over labelled corpora, as Spark jobs.

The package turns a labelled news corpus into keyed, cleaned, tokenized and encoded
tables; trains and scores linear, convolutional and recurrent classifiers; and reports
accuracy, macro-F1, confusion tables, learning curves and misclassified examples, all
as DataFrames that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Python functions of this package that run inside Spark tasks (pandas and Arrow
    batch functions) are serialized with their code, so executors need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
