"""Token groups, links and their counts against plain loops over the same tokens."""

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from glossa.llm import token_alignment
from glossa.llm.byte_tokens import byte_letters, read_tokenizer

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " two  spaces\n\nand lines ", "naïve café \U0001f600 你好",
         "<|endoftext|> and <s> are plain here", "a▁b has the mark that stands for a space", "x" * 5000, "\t", "word " * 3000]


def expected(texts):
    """By plain loops: each text's row, from the tokens' byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: b for b, c in byte_letters().items()}
    docs = []
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(byte_of[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
                 for i in two.encode(text) for p in [two.id_to_piece(i)]]
            if b"".join(x for _, x in b) != (" " + text).encode():
                a = b = []
        ranges = []
        for tokens in (a, b):
            at, found = 0, []
            for i, x in tokens:
                found.append((i, at, at + len(x)))
                at += len(x)
            ranges.append(found)
        cuts = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < cut) for side in ranges))
            low = cut
        links, start = [], 0
        for i, s, e in ranges[0]:
            while start < len(ranges[1]) and ranges[1][start][2] <= s:
                start += 1
            k = start
            while k < len(ranges[1]) and ranges[1][k][1] < e:
                links.append((i, ranges[1][k][0]))
                k += 1
        docs.append((len(a), len(b), groups, links))
    counts = Counter(p for d in docs for p in set(d[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in docs]


def report(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return token_alignment.token_alignment_report(spark, folder).collect()


def test_alignment_equals_plain_loops(spark, scratch):
    found = {r.doc_id: tuple(r)[1:] for r in report(spark, scratch, [(i, t, 7) for i, t in enumerate(TEXTS)])}
    assert [found[i] for i in range(len(TEXTS))] == expected(TEXTS)
    assert found[7][:3] == (0, 0, 0)


def test_counts_meet_across_blocks(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    linked = token_alignment.linked_tokens(docs, read_tokenizer(), token_alignment.read_pieces(), block_bytes=1)
    assert linked.select("block").distinct().count() > 5
    found = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in linked.join(token_alignment.link_totals(linked), "row").collect()}
    assert [found[i] for i in range(len(TEXTS))] == [x[3:6] for x in expected(TEXTS)]


def test_rows_without_id_and_repeats_are_kept(spark, scratch):
    rows = [(None, "same words"), (None, "same words"), (1, "same words"), (1, "same words")]
    found = report(spark, scratch, [(*r, 0) for r in rows])
    assert len(found) == 4 and {r.n_links * 4 for r in found} == {r.count_sum for r in found}


def test_empty_table(spark, scratch):
    assert report(spark, scratch, []) == []


def test_groups_keep_all_ids_in_order(spark):
    docs = spark.createDataFrame([(1, "Größenordnungen überall")], "doc_id long, text string")
    row = token_alignment.aligned_tokens(docs, read_tokenizer(), token_alignment.read_pieces()).first()
    assert sum(row.a_sizes) == len(row.a) and sum(row.b_sizes) == len(row.b) and len(row.a_sizes) == len(row.b_sizes)
