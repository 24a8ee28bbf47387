import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from fleetlens.llm import token_counts as tc




def pieces_of_file():
    return tc.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], tc.PIECES))


def test_counts_equal_the_tokenizer_on_documents(documents, odd_rows):
    pieces = pieces_of_file()
    lowest = min(score for _, score in pieces)
    made = Tokenizer(models.Unigram([("<none>", lowest), *pieces], 0))
    made.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = {r.doc_id: r.text for r in documents.collect()}
    counted = {r.doc_id: r.n_tokens for r in tc.token_report(documents).collect()}
    assert counted == {i: len(made.encode(t).ids) for i, t in texts.items()}
    for text in ["", " ", "  a  b ", "\U0001f600\U0001f601 x\U0001f600", "\n\ta", "x" * 5000] + [r.text for r in odd_rows.collect()]:
        assert tc.UnigramCounter(pieces).text(text) == len(made.encode(text or "").ids)


def test_ties_and_missing_characters_follow_the_tokenizer():
    rng = random.Random(6)
    for _ in range(300):
        names = {"".join(rng.choice("abc▁") for _ in range(rng.randint(1, 4))) for _ in range(8)}
        pieces = [(n, -float(rng.randint(1, 3))) for n in sorted(names)]
        made = Tokenizer(models.Unigram([("<none>", -3.0), *pieces], 0))
        made.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = tc.UnigramCounter([*pieces, ("<none>", -3.0)])
        text = "".join(rng.choice("abcd ") for _ in range(14))
        assert counter.text(text) == len(made.encode(text).ids), (pieces, text)


def test_odd_and_empty_tables(odd_rows, no_rows):
    rows = tc.token_report(odd_rows).collect()
    assert len(rows) == 9 and {r.n_tokens for r in rows if r.doc_id in (1, 2)} == {0}
    assert tc.token_report(no_rows).count() == 0
