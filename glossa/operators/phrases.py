"""Which words made the convolutional network decide as it did."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossa.operators.neural import CNN_WIDTH, cnn_forward


def phrase_shares(params: dict[str, np.ndarray], ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of ids its predicted class, and the first places of its phrases with what each adds to the logit of that class.

    A filter counts for the phrase where its value is highest, and not at all if that isn't above 0. Equal phrases are one.
    """
    logits, cache = cnn_forward(params, ids, keep=True)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(ids, CNN_WIDTH, axis=1))
    whole = windows.view(np.dtype((np.void, windows.itemsize * CNN_WIDTH)))[..., 0]
    for row, prediction in enumerate(logits.argmax(axis=1)):
        on = cache["h"][row] > 0
        _, first, phrase = np.unique(whole[row], return_index=True, return_inverse=True)
        at = first[phrase[cache["arg"][row][on]]]
        places, owner = np.unique(at, return_inverse=True)
        yield int(prediction), places, np.bincount(owner, (params["fc.weight"][prediction] * cache["h"][row])[on], len(places))


def decisive_phrases(encoded: DataFrame, params: dict[str, np.ndarray], batch_rows: int = 256) -> DataFrame:
    """(article_id, prediction, phrase, contribution) for rows of (article_id, ids, tokens); the last two are null if no filter is above 0."""
    shared = encoded.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = {k: v.astype(np.float64) for k, v in shared.value.items()}
        for whole in batches:
            for start in range(0, len(whole), batch_rows):
                batch, out = whole.iloc[start:start + batch_rows], []
                found = phrase_shares(p, np.stack(batch["ids"].to_numpy()).astype(np.int64))
                for key, tokens, (prediction, places, shares) in zip(batch["article_id"], batch["tokens"], found):
                    best = int(shares.argmax()) if len(shares) else None
                    phrase = None if best is None else " ".join(tokens[places[best]:places[best] + CNN_WIDTH])
                    out.append((key, prediction, phrase, None if best is None else float(shares[best])))
                yield pd.DataFrame(out, columns=["article_id", "prediction", "phrase", "contribution"])

    rows = encoded.select("article_id", "ids", F.slice("tokens", 1, F.size("ids")).alias("tokens"))
    return rows.mapInPandas(run, "article_id long, prediction int, phrase string, contribution double")
