"""Named jobs that score, train and compare classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glossa.operators import linear, neural
from glossa.operators import vocab as vocab_ops
from glossa.plans.common import SEQ_LEN, with_tokens
from glossa.plans.features import _distinct, stored_vocab
from glossa.session import read_table


def _score_stored(spark: SparkSession, tables_dir: str, model_name: str, tensors: list[str]) -> DataFrame:
    return score_texts(spark, tables_dir, _distinct(spark, tables_dir), model_name, tensors)


def score_texts(spark: SparkSession, tables_dir: str, rows: DataFrame, model_name: str, tensors: list[str], key: str = "article_id") -> DataFrame:
    """(key, logits, prediction) of a stored model for rows with a description."""
    weights = read_table(spark, tables_dir, "model_weights")
    vocab_id = weights.where(weights.model_name == model_name).select("vocab_id").first()["vocab_id"]
    params = neural.load_params(weights, model_name, tensors)
    vocab = stored_vocab(spark, tables_dir, vocab_id)
    encoded = vocab_ops.encode_and_pad(with_tokens(rows), vocab, SEQ_LEN, key=key, vocab_is_small=vocab_ops.vocab_fits_broadcast(vocab))
    return neural.score(encoded, params, key=key)


def score_cnn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _score_stored(spark, tables_dir, "cnn_small", neural.CNN_TENSORS)


def score_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _score_stored(spark, tables_dir, "lstm_small", neural.LSTM_TENSORS)


def classify_files(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The topic of every article in the JSON Lines files below `folder`, plain or gzip, labelled or not.

    Returns (file_name, line, predicted_class, confidence), written as a table. Lines that aren't one JSON object go to a
    table of their own, with file, line and reason.
    """
    from pyspark.sql import functions as F

    from glossa.functions.scoring import max_softmax
    from glossa.session import scratch_path, write_and_reload
    from glossa.sources import feed
    from glossa.sources.corpus import read_class_names

    root = scratch_path(spark, "classified")
    feed.allow_duplicate_json_keys(spark)
    lines = feed.read_landed_lines(spark, folder).withColumn("file_name", feed.relative_name(spark, folder))
    parsed = feed.parse_lines(lines).select("file_name", F.col("line_no").alias("line"), "reason", "description", F.monotonically_increasing_id().alias("row"))
    parsed = write_and_reload(parsed, f"{root}/lines")
    parsed.where(~feed.is_object()).select("file_name", "line", "reason").write.parquet(f"{root}/quarantine")
    good = parsed.where(feed.is_object())
    scored = score_texts(spark, tables_dir, good, "cnn_small", neural.CNN_TENSORS, key="row")
    names = read_class_names(spark, tables_dir).select((F.col("label") - 1).alias("prediction"), F.col("name").alias("predicted_class"))
    topics = scored.join(F.broadcast(names), "prediction", "left").join(good.select("row", "file_name", "line"), "row")
    return write_and_reload(topics.select("file_name", "line", "predicted_class", max_softmax("logits").alias("confidence")), f"{root}/topics")


def _tfidf_inputs(spark: SparkSession, tables_dir: str):
    from glossa.plans.common import MAX_TOKENS, split_tokens, train_rows
    from glossa.session import scratch_path, write_and_reload

    split = split_tokens(spark, tables_dir)
    vocab = write_and_reload(vocab_ops.build_vocab(train_rows(split), max_tokens=MAX_TOKENS).coalesce(1), scratch_path(spark, "vocab"))
    return split, linear.vocabulary_list(vocab)


def _fit_and_predict(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    from pyspark.sql import functions as F

    from glossa.session import scratch_path

    split, tokens = _tfidf_inputs(spark, tables_dir)
    train = split.where(F.col("split") == "train")
    fit = linear.fit_logistic if which == "logistic" else linear.fit_linear_svm
    model = fit(train, tokens)
    model.write().overwrite().save(scratch_path(spark, f"{which}_model"))
    return linear.predict_classes(model, split.where(F.col("split") == "test"))


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, "logistic")


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit_and_predict(spark, tables_dir, "linear_svm")


def baseline_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF + logistic regression and linear SVM, evaluated on test; the higher macro-F1
    wins (the SVM on a tie). Writes metrics JSON and error CSVs for both."""
    from pyspark.sql import functions as F

    from glossa.operators import errors as err_ops
    from glossa.operators import evaluation as ev_ops
    from glossa.session import scratch_path
    from glossa.sources import sinks
    from glossa.sources.corpus import distinct_articles, read_articles, read_class_names

    split, tokens = _tfidf_inputs(spark, tables_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    root = scratch_path(spark, "baseline")
    preds = []
    for order, (name, fit) in enumerate([("logistic", linear.fit_logistic), ("linear_svm", linear.fit_linear_svm)]):
        model = fit(train, tokens)
        model.write().overwrite().save(f"{root}/{name}_model")
        p = linear.predict_classes(model, test).withColumn("run_id", F.lit(order).cast("long"))
        preds.append(p.withColumn("model", F.lit(name)))
    ev = preds[0].unionByName(preds[1]).persist()
    metrics = ev_ops.evaluate(ev).join(
        ev_ops.accuracy(ev).select("run_id", (F.col("n") - F.col("n_correct")).alias("n_errors")), "run_id"
    ).join(ev.select("run_id", "model").distinct(), "run_id")
    sinks.write_json_records(metrics.select("model", "accuracy", "macro_f1", "confusion_matrix"), f"{root}/metrics",
                             partition_col="model")
    corpus = distinct_articles(read_articles(spark, tables_dir))
    names = read_class_names(spark, tables_dir)
    errs = err_ops.filter_errors(ev)
    first20 = err_ops.error_report(err_ops.first_errors(errs, 20), corpus, names)
    sinks.write_report_csv(first20, f"{root}/first_errors")
    best = metrics.orderBy(F.desc("macro_f1"), F.desc("run_id")).limit(1).select("run_id", F.lit(True).alias("is_best"))
    best_row = best.first()
    first10 = err_ops.error_report(
        err_ops.first_errors(errs.where(F.col("run_id") == best_row["run_id"]), 10), corpus, names
    )
    sinks.write_single_report(first10, f"{root}/best_model_first_errors")
    out = metrics.join(best, "run_id", "left").select(
        "model", "accuracy", "macro_f1", "n_errors", F.coalesce("is_best", F.lit(False)).alias("is_best")
    )
    return out


# Forget-gate bias added at initialisation of the recurrent network, so that the cell
# state can carry the text through the trailing padding it reads.
LSTM_FORGET_BIAS = 3.0

TRAIN_OUTPUT_SCHEMA = (
    "model string, epochs_run int, best_epoch int, stopped_epoch int, best_dev_loss double, "
    "test_accuracy double, test_macro_f1 double"
)


def run_folder(features: DataFrame, cfg) -> str:
    """The folder of the run with these rows and settings: the same after a stop, another if either changes."""
    from dataclasses import asdict
    from hashlib import sha256

    from pyspark.sql import functions as F

    from glossa.session import checkpoint_root

    rows = features.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("article_id", "split", "y", "ids"))).first()
    name = sha256(repr((tuple(rows), sorted(asdict(cfg).items()))).encode()).hexdigest()[:16]
    return f"{checkpoint_root(features.sparkSession)}/glossa/epochs-{cfg.kind}-{name}"


def train_and_measure(spark: SparkSession, tables_dir: str, kind: str, out_dir: str | None = None,
                      features=None, **settings):
    """Train one network on the featurized corpus and measure it on test.

    Returns (summary row DataFrame, test predictions (run_id, article_id, y, prediction, logits),
    result). Writes the weights, the history of losses and the predictions below `out_dir`, a new
    folder. Finished epochs have a folder of their own, from which a stopped run goes on when
    it is started again with the same rows and settings.
    """
    from pyspark.sql import functions as F

    from glossa.operators import evaluation as ev_ops
    from glossa.operators import training
    from glossa.plans.features import featurize_frames
    from glossa.session import scratch_path, write_and_reload

    vocab, features = features or featurize_frames(spark, tables_dir)
    vocab_size = vocab.agg(F.max("token_id")).first()[0] + 1
    cfg = training.TrainConfig(kind=kind, vocab_size=vocab_size, **settings)
    out_dir = out_dir or scratch_path(spark, f"train_{kind}")
    res = training.train(features, cfg, run_folder(features, cfg))
    spark.createDataFrame(neural.params_to_rows(res.params, kind),
                          "model_name string, tensor string, shape array<int>, values array<float>") \
        .write.parquet(f"{out_dir}/weights")
    spark.createDataFrame([(kind, h["epoch"], h["train_loss"], h["dev_loss"]) for h in res.history],
                          "model string, epoch int, train_loss double, dev_loss double") \
        .write.parquet(f"{out_dir}/history")
    test = features.where(F.col("split") == "test")
    scored = neural.score(test, res.params, mask_padding=cfg.mask_padding).join(
        test.select("article_id", "y"), "article_id"
    )
    preds = write_and_reload(
        scored.select(F.lit(0).cast("long").alias("run_id"), "article_id", "y", "prediction", "logits"),
        f"{out_dir}/predictions")
    acc = ev_ops.accuracy(preds).first()
    f1 = ev_ops.macro_f1(ev_ops.confusion_counts(preds)).first()
    row = (kind, res.epochs_run, res.best_epoch, res.stopped_epoch, res.best_dev_loss,
           None if acc is None else acc["accuracy"], None if f1 is None else f1["macro_f1"])
    return spark.createDataFrame([row], TRAIN_OUTPUT_SCHEMA), preds, res


def train_cnn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_measure(spark, tables_dir, "cnn")[0]


def train_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_measure(spark, tables_dir, "lstm", forget_bias=LSTM_FORGET_BIAS)[0]


def run_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load to report for both networks: split, encode, train CNN and LSTM side by side, evaluate on
    test, pick the winner by macro-F1 (the later model on a tie) and write every model's
    metrics and history as JSON and its sampled error report as CSV, plus the winner's.

    Returns one row per model: model, accuracy, macro_f1, n_errors, best_epoch,
    stopped_epoch, is_best.
    """
    from multiprocessing.pool import ThreadPool

    from pyspark import inheritable_thread_target
    from pyspark.sql import functions as F

    from glossa.operators import errors as err_ops
    from glossa.operators import evaluation as ev_ops
    from glossa.plans.features import featurize_frames
    from glossa.session import scratch_path
    from glossa.sources import sinks
    from glossa.sources.corpus import distinct_articles, read_articles, read_class_names

    root = scratch_path(spark, "experiment")
    frames = featurize_frames(spark, tables_dir)
    kinds = {"cnn": {}, "lstm": {"forget_bias": LSTM_FORGET_BIAS}}

    def trained(kind: str):
        return train_and_measure(spark, tables_dir, kind, out_dir=f"{root}/{kind}", features=frames, **kinds[kind])

    # A network has no more tasks than shards, so one alone can leave cores idle.
    with ThreadPool(len(kinds)) as pool:
        results = pool.map(inheritable_thread_target(spark)(trained), kinds, chunksize=1)
    preds, summaries = [], []
    for order, (kind, (_, p, res)) in enumerate(zip(kinds, results)):
        preds.append(p.withColumn("run_id", F.lit(order).cast("long")).drop("logits"))
        summaries.append((order, kind, res.best_epoch, res.stopped_epoch,
                          [h["train_loss"] for h in res.history], [h["dev_loss"] for h in res.history]))
    ev = preds[0].unionByName(preds[1])
    meta = spark.createDataFrame(summaries, "run_id long, model string, best_epoch int, stopped_epoch int, "
                                            "train_loss array<double>, val_loss array<double>")
    metrics = ev_ops.evaluate(ev).join(
        ev_ops.accuracy(ev).select("run_id", (F.col("n") - F.col("n_correct")).alias("n_errors")), "run_id"
    ).join(meta, "run_id")
    sinks.write_json_records(metrics.select("model", "accuracy", "macro_f1", "confusion_matrix"),
                             f"{root}/metrics", partition_col="model")
    sinks.write_json_records(meta.select("model", "train_loss", "val_loss", "stopped_epoch"),
                             f"{root}/history", partition_col="model")
    corpus = distinct_articles(read_articles(spark, tables_dir))
    report = err_ops.error_report(err_ops.sample_errors(err_ops.filter_errors(ev), 10), corpus,
                                  read_class_names(spark, tables_dir))
    sinks.write_report_csv(report, f"{root}/errors")
    best = ev_ops.best_run(metrics.select("run_id", "macro_f1")).first()
    best_model = metrics.where(F.col("run_id") == best["run_id"]).first()["model"].upper()
    sinks.write_single_report(report.where(F.col("run_id") == best["run_id"]),
                              f"{root}/best_model_{best_model}_misclassified.csv")
    return metrics.select(
        "model", "accuracy", "macro_f1", "n_errors", "best_epoch", "stopped_epoch",
        (F.col("run_id") == F.lit(best["run_id"])).alias("is_best"),
    )
