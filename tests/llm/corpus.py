"""Helpers for building small test corpora. All text is synthetic, and the edge-case rows are deliberate."""

from random import Random

from pyspark.sql import DataFrame

from tests.support import create_df

# The extra columns deliberately share names with the operators' output and intermediate columns.
DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint, row string, variant string, score string, spans int, `a.b` int"
EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, node string, known string"
)


def generate_text(rng: Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tu",
        "ra",
        "sé",
        "ün",
        "vo",
        "dri",
        "pel",
        "ósh",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_rows(rng: Random) -> list[tuple]:
    """Generate rows covering null, empty and very long texts, a duplicate row, two texts with one id, and null ids."""
    duplicate_text = generate_text(rng, 40)
    long_text = "\n".join(generate_text(rng, 9_000) for _ in range(6))
    return [
        *((-1, None), (-2, ""), (-3, " \n\t "), (-4, "🍪"), (2**62, long_text)),
        *(
            (900_001, duplicate_text),
            (900_001, duplicate_text),
            (900_001, generate_text(rng, 30)),
            (900_002, duplicate_text),
        ),
        *((None, duplicate_text), (None, None)),
    ]


def create_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, text and len(text) or 0, "r", None, "s", None, 1)
        for doc_id, text in rows
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, full_rows).repartition(3)


def create_embeddings_df(spark, rows):
    return create_df(
        spark, EMBEDDINGS_SCHEMA, [(*row, "n", None) for row in rows]
    ).repartition(3)


def spy_on_input_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module's function and return a list that records the total rows in each call's DataFrame arguments."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(*args):
        row_counts.append(
            sum(arg.count() for arg in args if isinstance(arg, DataFrame))
        )
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def compute_component_ids(ids: list[int], edges) -> list[int]:
    """Return the smallest id in each row's connected component. Edges are pairs of indices into `ids`."""
    parents = list(range(len(ids)))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(
            map(find_root, edge), key=lambda node: (ids[node], node)
        )
        parents[max_root] = min_root
    return [ids[find_root(node)] for node in range(len(ids))]
