"""Small test corpora. All texts are synthetic."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "shard",
    "doc",
    "variant",
    "notes",
    "_work",
    "_WORK_",
    "_salt",
    "row",
    "bytes",
    "ids",
    "n_removed",
    "component_id",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu na re si to vu an el in or ust ing".split()


def generate_text(seed, num_words, syllables=_SYLLABLES):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.1
        words.append(word + "." * is_sentence_start)
    return " ".join(words)


def make_edge_case_rows():
    """Build rows with null, empty, blank or long texts and null, duplicate, negative or extreme ids."""
    duplicate_text = generate_text("twice", 120)
    null_id_text = generate_text("nameless", 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "Ünï cödé  東京　 🙂 é İΣ\x00\x1c x  y <|endoftext|> it's 12,5"),
        (9006, generate_text("long", 40_000)),
        (9007, "x" * 5_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text("first", 90)),
        (9009, generate_text("second", 90)),
        (None, null_id_text),
        (9010, null_id_text),
        (None, generate_text("alone", 90)),
        (None, None),
        (-(2**63), generate_text("lowest", 90)),
        (2**63 - 2, generate_text("lowest", 90)),
    ]


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows plus extra columns with conflicting names."""
    extra_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
    return spark.createDataFrame(
        padded_rows, f"doc_id long, text string{extra_ddl}"
    ).coalesce(3)


def encode_utf8(text):
    return (text or "").encode()


def rank(doc_id):
    """Return a sort key that orders ids ascending, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def find_connected_components(num_nodes, edges):
    """Return the smallest node id in each node's component, using label propagation."""
    labels, changed = list(range(num_nodes)), True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def make_overlapping_rows():
    """Build texts with shared substrings, a third containing the same passage, plus periodic texts."""
    rng = random.Random(1)
    texts = [generate_text("origin", 600)]
    shared_passage = generate_text("passage", 100)
    for index in range(90):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([60, 120, 399, 400, 401, 900])]
        overlap = shared_passage if index % 3 == 0 else excerpt
        texts.append(
            f"{generate_text(index, rng.randint(0, 90))} {overlap} {generate_text(-index, 70)}"
        )
    texts += ["a" * 400, "b" * 401, "ha " * 900, "ha " * 140 + "ho " * 200, "é" * 300]
    texts += [generate_text("self", 100) + " and again " + generate_text("self", 100)]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))
