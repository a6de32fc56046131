"""Token counts of whole texts by public tokenizer files; only lengths leave the Python workers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.words import buffers, slices

# Pieces whose lengths a worker remembers, and the longest of them; about 60 MB.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
# Characters of a text that are cut into pieces at once.
STRETCH = 1 << 20

_IRREGULAR = re.compile(r"^ | $|  ")
_WORD_END = re.compile(r"[^ ▁][ ▁]")
_PIECE = re.compile(r" *[^ ]+(?: +$)?| +$")


def pieces(text: str) -> list[str]:
    """Cut ``text`` before the spaces that follow a word; each later piece loses one space, which encoding puts back.

    The mark that sentencepiece writes for a space counts as one in texts, too.
    """
    text = text.replace("▁", " ")
    if not _IRREGULAR.search(text):
        return text.split(" ") if text else []
    cut = _PIECE.findall(text)
    return cut[:1] + [p[1:] for p in cut[1:]]


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a long text where ``pieces`` would cut it, too, at the first such place after each ``size`` characters."""
    at, end = 0, len(text.rstrip(" ▁"))
    while len(text) - at > size:
        place = _WORD_END.search(text, at + size)
        if not place or place.end() > end:
            break
        yield text[at:place.end() - 1]
        at = place.end()
    yield text[at:]


def _sentencepiece(path: str) -> Callable[[list[str]], list[int]]:
    """Count by pieces where no token goes on past a word into a space, which makes these cuts safe; else by whole texts."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    coder, rules = SentencePieceProcessor(model_proto=model.SerializeToString()), model.normalizer_spec
    lengths = lambda texts: [len(x) for x in coder.encode(texts, num_threads=1)]
    safe = (rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
            and not model.trainer_spec.treat_whitespace_as_suffix
            and not any("▁" in p.piece.lstrip("▁") for p in model.pieces))
    if not safe:
        return lengths
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        out = []
        for text in texts:
            total = 0
            for stretch in stretches(text):
                cut = pieces(stretch)
                if max(map(len, cut), default=0) > LONGEST_REMEMBERED:
                    total += sum(lengths([p for p in cut if len(p) > LONGEST_REMEMBERED]))
                    cut = [p for p in cut if len(p) <= LONGEST_REMEMBERED]
                new = [p for p in set(cut) if p not in known]
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(set(cut))
                known.update(zip(new, lengths(new)))
                total += sum(map(known.__getitem__, cut))
            out.append(total)
        return out
    return count


def _tokenizers(path: str) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(path)
    coder.no_truncation()
    coder.no_padding()
    return lambda texts: [len(x.ids) for x in coder.encode_batch(texts, add_special_tokens=False)]


def _counted(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = (_sentencepiece if path.endswith(".model") else _tokenizers)(path)
        for b in slices(batches, 1):
            texts = b.column(1).fill_null("")
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(np.diff(buffers(texts)[1])), pa.array(count(texts.to_pylist()), pa.int64())],
                ["id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, by the tokenizer file at the path ``tokenizer``.

    ``.model`` files are read by sentencepiece, ``.json`` files by tokenizers; the path must
    exist on every worker.  No tokens are added at either end, nothing is truncated or
    padded.  Texts go to the tokenizer in batches of about equal bytes.  A null or empty text
    has no bytes and no tokens.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(_counted(tokenizer), f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))
