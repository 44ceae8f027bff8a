"""Word-by-word encoding gives the ids that the tokenizer gives for whole texts."""

import tracemalloc

import pyarrow as pa

from leadlake.llm.encoding import WordEncoder, tokenizer_json


def test_ids_of_texts_with_odd_boundaries():
    # Made up for the test: stops, combining marks, rare spaces and text that reads like a special token.
    texts = [
        "a,b.c 3.14 x's, don't. \u00e9, e\u0301, a,\u0301 A\u03a3. \u03a3; ok?!", "a\u0338=; b:\u0338", "<|endoftext|>, z.",
        "", None, "...", ",a", "a,", " ,\u200b.a\u00a0b,\u3000c.", "I'd,'ve. 1:'s", "word, " * 3000,
    ]
    encoder = WordEncoder(tokenizer_json(), remembered=20)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        ends = counts.cumsum()
        for text, n, end in zip(texts, counts, ends, strict=True):
            expected = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[end - n : end].tolist() == expected
        assert encoder.count(pa.array(texts)).tolist() == counts.tolist()


def test_frequent_words_stay_remembered(monkeypatch):
    encoder, learned = WordEncoder(tokenizer_json(), remembered=20), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words, hashes: learned.extend(words.to_pylist()) or learn(words, hashes))
    for i in range(12):
        text = f"often again a{i} b{i} c{i} d{i}"
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder._words) <= 20
    assert learned.count("often") == learned.count("again") == 1


def test_memory_for_many_texts():
    """Four megabytes of texts are not all taken apart at once."""
    texts, encoder = pa.array(["some words of a text " * 500] * 400), WordEncoder(tokenizer_json())
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
