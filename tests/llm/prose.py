"""Texts that are made up for the tests."""

from random import Random

# Synthetic languages, each defined as (syllables, stop words).
LANGUAGES = {
    "aa": ("ka ri to mu na se lo vi pe da".split(), "the of and is".split()),
    "bb": ("sch ung ein ber tz ach ör keit pf".split(), "der und ist mit".split()),
    "cc": ("ция ов ен ра ски до мы жи".split(), "и в на".split()),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "One two",
    "123 456 !!!",
    "nul\0byte \x0b\x1f\x7f\xa0 É é İ 😀 é",
    "a" * 700,
]


def generate_text(seed, num_words=120, language="aa"):
    rng = Random(seed)
    syllables, stop_words = LANGUAGES[language]

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choices(
            [word, word.capitalize(), word + ",", word + ".", word + ".\n"],
            [20, 2, 1, 2, 1],
        )[0]

    return " ".join(generate_word() for _ in range(num_words))


def edited(text, seed, changes=1):
    rng, words = Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_mixed_corpus():
    """Build a corpus of unique texts, exact and near duplicates, a shared passage, edge cases and a very long text."""
    passage = generate_text("passage", 60)
    base = generate_text("base", 400)
    texts = [generate_text(i, 20 + 7 * i, "aa bb cc".split()[i % 3]) for i in range(30)]
    texts += [
        f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 30)}"
        for i in range(30)
    ]
    texts += [
        base,
        base,
        texts[5],
        *(edited(base, i) for i in range(12)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "ab " * 300,
        "ab " * 200 + "c",
        f"{generate_text('long', 30_000)} {passage}",
    ]
    Random(0).shuffle(texts)
    return {3 * i - 40: text for i, text in enumerate(texts)}
