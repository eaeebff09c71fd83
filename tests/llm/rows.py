"""Small tables for the tests: all texts, labels and personal data in them are made up."""

import random

SYLLABLES = "ba ce di fo gu la me ni po ru sta tre vi xo zu".split()
DOCUMENTS = "doc_id long, text string, lang string, score double, `rank` int, component_id long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def text(rng: random.Random, sentences: int = 6) -> str:
    return " ".join(sentence(rng, rng.randint(4, 14)) for _ in range(sentences))


def documents(spark, texts):
    """A documents table whose further columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, 0.5, 1, -1) for i, t in enumerate(texts)], DOCUMENTS)


def odd_texts(rng: random.Random, many: int = 40) -> list:
    """Ordinary texts, nulls, blanks, copies, near copies, other scripts and one very long text."""
    plain = [text(rng) for _ in range(many)]
    near = [t.replace(" ", "  ", 1).upper() for t in plain[:3]] + [t + " Ende" for t in plain[3:6]]
    return [*plain, None, None, "", " \n\t ", "a", "A a", *plain[:4], *near, "Ça va été où naïve. ÉÀ ß ñ", "你好 世界 привет мир",
            "x\x0by\x1cz don't 3.14 #!? <|endoftext|> end", text(rng, 900)]
