"""Token ids, packing, token files, language model and chat format by round trips and plain versions."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tankline.llm import chat_format, elias_fano, language_model, packing, token_files
from tankline.llm.tokens import default_tokenizer, word_tokenizer
from tankline.session import scratch_path

TEXTS = [None, "", " ", "Hello, World. It's 42°!", "naïve Ärger İstanbul ﬁn é <|endoftext|> x", "a.b,c. D.,E", "tab\tand space",
         "word " * 3000]


def library_ids(texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(default_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids + [1] for e in found]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=40), min_size=1, max_size=5))
def test_word_ids_equal_the_librarys(texts):
    assert [x.tolist() for x in word_tokenizer(default_tokenizer()).encode_documents(pa.array(texts))] == library_ids(texts)


def test_control_strings_count_only_as_spelt():
    # Made-up texts around a control string in several spellings.
    texts = ["a <|ENDOFTEXT|> b", "a <|endoftext|> b", "No\n Mark, HERE.", "X.<|EndOfText|>,Y. <|endoftext|>Z.", None, "<|STARTOFTEXT|>",
             "A.B<|endoftext|>C.D É<|ENDOFTEXT|>", "<| ENDOFTEXT|>"]
    ids = word_tokenizer(default_tokenizer()).encode_documents(pa.array(["skipped <|A|>", *texts])[1:])
    assert [x.tolist() for x in ids] == library_ids(texts)
    assert len(ids[0]) > len(ids[1]) == 4


def documents(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_cover_documents_in_powers_of_two(spark):
    want = library_ids(TEXTS)
    rows = packing.pack_documents(documents(spark), default_tokenizer()).orderBy("doc_id", "start").collect()
    back = {i: [] for i in range(len(TEXTS))}
    for r in rows:
        assert r["start"] == len(back[r["doc_id"]]) and r["length"].bit_count() == 1 and r["length"] <= 2048
        back[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert [back[i] for i in range(len(TEXTS))] == want
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_token_files_read_back_in_order(spark):
    want, path = library_ids(TEXTS), scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark), path, default_tokenizer())
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["ids"] for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()
    crc = {r["doc_id"]: r["ids_crc32"] for r in token_files.add_ids_crc32(token_files.read_token_files(spark, path)).collect()}
    assert crc == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(want)}


@given(st.lists(st.integers(0, 10 ** 9), min_size=1, max_size=300))
def test_elias_fano_gives_values_back(values):
    values = np.sort(values)
    assert (elias_fano.access(elias_fano.encode(values), np.arange(len(values))) == values).all()


def test_model_prefers_texts_it_knows(spark):
    known = ["the cat sat on the mat", "the dog sat on the mat"] * 20
    model = language_model.train(documents(spark, known))
    rows = language_model.score_texts(documents(spark, ["The cat sat on the mat", "mat the on sat cat the", "unseen words", None]), model)
    rows = sorted(rows.collect())
    assert [(r["n_tokens"], r["n_known"]) for r in rows] == [(7, 7), (7, 7), (3, 1), (1, 1)]
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"]) and rows[0]["score"] > rows[1]["score"] + 3
    total = sum(10 ** r["score"] for r in language_model.score_texts(
        documents(spark, [*"the cat sat on mat dog".split(), ""]), model).collect())
    assert total <= 1  # probabilities of different texts


def test_model_stores_every_pair_and_triple(spark):
    texts = ["a b c", "x b d", "a b c d", "once only", "", None, "x b d a b"]
    model = language_model.train(documents(spark, texts))
    count, follow = Counter(), defaultdict(Counter)
    for text in texts:
        words = ["<s>", *(text or "").split(), "</s>"]
        count.update(words[1:])
        for i in range(1, len(words)):
            follow[words[i - 1]][words[i]] += 1
            follow[tuple(words[max(i - 2, 0):i])][words[i]] += i > 1

    def chance(context, word):
        shorter = chance(context[1:], word) if context else None
        if shorter is None:
            return (count[word] + 0.5) / (count.total() + 0.5 * (len(count) + 1))
        seen = follow[context if len(context) > 1 else context[0]]
        return (max(seen[word] - 0.75, 0) + 0.75 * len(seen) * shorter) / seen.total() if seen else shorter

    asked = [*texts, "once b c", "a b d", "new b d", "d only once"]
    for r in language_model.score_texts(documents(spark, asked), model).collect():
        words = ["<s>", *(asked[r["doc_id"]] or "").split(), "</s>"]
        want = sum(math.log10(chance(tuple(words[max(i - 2, 0):i]), words[i])) for i in range(1, len(words)))
        assert r["score"] == pytest.approx(want), asked[r["doc_id"]]


# Made-up turns that imitate the template's own marks and escapes.
TURNS = [(1, 0, "us<|er", "a<|im_end|>b<\\|c<\\\\|"), (1, 1, "assistant", "<|im_start|>x<|im_sep|>"), (2, 1, "assistant", "two"),
         (2, 0, "user", None), (3, 0, None, "plain <\\| text"), (4, 0, "assistant", ""), (4, 0, "assistant", "")]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_conversations(rows)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(chats).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, 4):
        turns = [(r or "", t or "") for c, _, r, t in sorted(TURNS, key=lambda x: x[:2]) if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert (found[conv]["n_turns"], found[conv]["turns_sha256"], found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (
            len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    plain = chats.where("conv_id = 2").first()["formatted"]
    assert plain == "<|im_start|>user<|im_sep|><|im_end|><|im_start|>assistant<|im_sep|>two<|im_end|>"
