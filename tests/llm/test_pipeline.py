"""The pipeline's stages on odd rows."""

import numpy as np
from tokenizers import Tokenizer, decoders, models, pre_tokenizers, trainers

import corpus_pipeline


def test_windows_hold_every_token_of_their_documents(spark, tmp_path, monkeypatch):
    letters = Tokenizer(models.BPE())  # one token for each byte
    letters.pre_tokenizer, letters.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    letters.train_from_iterator([], trainers.BpeTrainer(
        vocab_size=259, special_tokens=["<a>", "<b>", "<end>"], initial_alphabet=pre_tokenizers.ByteLevel.alphabet()))
    letters.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = ["plain words " * 500, "Über ü\n\n two  spaces ", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = corpus_pipeline.packing(spark, rows, "").toPandas().sort_values(["doc_id", "start"])
    packed = np.frombuffer(b"".join(found.ids), "<u4").tolist()
    assert letters.decode(packed, skip_special_tokens=False) == "".join(f"{text or ''}<end>" for text in texts)
