"""A Merkle manifest with one root hash per dataset and a short inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines their roots. Instead of
pointers, each node stores the interval [lo, hi) of leaf ranks that it covers. A leaf's ancestors
are the nodes whose intervals contain its own, and its proof siblings under an ancestor are the
children whose intervals do not.

Levels are processed in groups called *bands*. Within a band, the nodes under one node of its top
level form a *bucket* of bounded size. Hashing and range joins run per bucket, so the top of a large
source's tree is joined to a few hundred nodes rather than to all of its leaves.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    flatten,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from accesslens.llm.columns import stash_columns, restore_columns
from accesslens.operators.ordering import with_position
from accesslens.sources.filesystem import Location
from accesslens.sources.scratch import Scratch, releasing_scratch

FAN_OUT = 3
BAND_LEVELS = 4
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"
_BUCKET_KEYS = ["tree", "bucket"]


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of `fields`, which default to LEAF_FIELDS.

    Each field is encoded as `<byte length>:<value>`, or as `-` if null.
    """

    def encode_field(field: Column | str) -> Column:
        value = (col(field) if isinstance(field, str) else field).cast("string")
        return coalesce(concat(octet_length(value), lit(":"), value), lit("-"))

    return _sha256_concat(*map(encode_field, fields or LEAF_FIELDS))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and proof. It matches the manifest only if neither changed."""
    leaf_col = col(leaf) if isinstance(leaf, str) else leaf
    return aggregate(
        proof,
        leaf_col,
        lambda acc, step: _sha256_concat(step["left"], acc, step["right"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    return _sha256_concat(
        flatten(transform(proof, lambda s: concat(s["left"], s["right"])))
    )


@dataclass(frozen=True)
class Forest:
    """Merkle trees keyed by `tree` and stored in bands of `band_levels` levels.

    `leaves` and each of the `bands` have the columns tree, tree_size, lo, hi and digest. Bands also
    have `level` and `children`. A tree whose root is below the top of the last band is padded with
    childless nodes that repeat its root digest.
    """

    leaves: DataFrame
    bands: list[DataFrame]
    fan_out: int
    band_levels: int

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        order_by: list[Column],
        fan_out: int,
        band_levels: int,
        scratch: Scratch,
    ) -> "Forest":
        """Build trees bottom-up from `df` (tree, digest), sorting their leaves by `order_by`."""
        with releasing_scratch():
            ranked_df = with_position(
                Scratch(scratch.spark).save(df), ["tree"], order_by
            )
            ranked_df = ranked_df.withColumnsRenamed(
                {"position": "lo", "group_size": "tree_size"}
            )
            leaves = scratch.save(ranked_df.withColumn("hi", col("lo") + 1))
        max_tree_size = leaves.agg(F.max("tree_size")).first()[0] or 0
        forest = cls(leaves, [], fan_out, band_levels)
        while forest._width(len(forest.bands)) < max_tree_size:
            forest.bands.append(scratch.save(forest._next_band()))
        return forest

    @classmethod
    def read(cls, directory: Location) -> "Forest":
        """Load a forest saved by `write`."""
        if (metadata := (directory / "shape.json").read_json()) is None:
            raise FileNotFoundError(f"{directory} holds no complete hash trees")
        read_parquet = directory.spark.read.parquet
        bands = [
            read_parquet(f"{directory}/band-{i}") for i in range(metadata.pop("bands"))
        ]
        return cls(read_parquet(f"{directory}/leaves"), bands, **metadata)

    def write(self, directory: Location) -> None:
        """Save the forest as Parquet, writing `shape.json` last so partial writes are detectable."""
        self.leaves.write.parquet(f"{directory}/leaves")
        for i, band in enumerate(self.bands):
            band.write.parquet(f"{directory}/band-{i}")
        metadata = {
            "bands": len(self.bands),
            "fan_out": self.fan_out,
            "band_levels": self.band_levels,
        }
        (directory / "shape.json").publish(json.dumps(metadata))

    def roots(self) -> DataFrame:
        """Return the root node of each tree."""
        return self._floor(len(self.bands))

    def paths(self, root_proofs: DataFrame) -> DataFrame:
        """Return every leaf with its `proof`, given the `proof` for the root of each `tree`.

        Other columns of `root_proofs` are also propagated to the leaves. Bands are processed
        top-down, with each node prepending its steps to its bucket's proof, so complete leaf proofs
        are never shuffled.
        """
        inherited_cols = [name for name in root_proofs.columns if name != "tree"]
        paths = self.roots().join(root_proofs, "tree")
        for band in reversed(range(len(self.bands))):
            bucket_proofs = paths.select("tree", self._bucket(band), *inherited_cols)
            paths = (
                self._steps(band)
                .join(bucket_proofs, _BUCKET_KEYS)
                .withColumn("proof", concat("steps", "proof"))
                .drop("steps", "bucket")
            )
        return paths

    def _width(self, num_bands: int) -> int:
        """Return the number of leaves in a full subtree that spans `num_bands` bands."""
        return self.fan_out ** (num_bands * self.band_levels)

    def _bucket(self, band: int) -> Column:
        return expr(f"lo div {self._width(band + 1)}").alias("bucket")

    def _floor(self, band: int) -> DataFrame:
        """Return the nodes at the level directly below a band."""
        if not band:
            return self.leaves
        top_nodes = self.bands[band - 1].filter(col("level") == band * self.band_levels)
        return top_nodes.drop("level", "children")

    def _next_band(self) -> DataFrame:
        """Build the next band, shuffling once by bucket and then hashing all its levels locally."""
        band, levels = len(self.bands), []
        nodes = (
            self._floor(band)
            .withColumn("bucket", self._bucket(band))
            .repartition(*_BUCKET_KEYS)
        )
        for level in range(
            band * self.band_levels + 1, (band + 1) * self.band_levels + 1
        ):
            is_above_root = col("tree_size") <= self.fan_out ** (level - 1)
            root_digest = when(is_above_root, col("children")[0]["digest"])
            nodes = (
                nodes.groupBy(
                    *_BUCKET_KEYS, "tree_size", expr(f"lo div {self.fan_out**level}")
                )
                .agg(
                    sort_array(collect_list(struct("lo", "hi", "digest"))).alias(
                        "children"
                    )
                )
                .select(
                    *_BUCKET_KEYS,
                    "tree_size",
                    lit(level).alias("level"),
                    array_min("children.lo").alias("lo"),
                    array_max("children.hi").alias("hi"),
                    root_digest.otherwise(_sha256_concat(col("children.digest"))).alias(
                        "digest"
                    ),
                    when(~is_above_root, col("children")).alias("children"),
                )
            )
            levels.append(nodes.drop("bucket"))
        return reduce(DataFrame.union, levels)

    def _steps(self, band: int) -> DataFrame:
        """Return a band's input nodes with their proof siblings under each ancestor in the band."""
        nodes = self._floor(band).withColumn("bucket", self._bucket(band))
        ancestors = self.bands[band].filter("children IS NOT NULL")
        ancestors = ancestors.select(
            col("tree").alias("their_tree"),
            self._bucket(band).alias("their_bucket"),
            col("lo").alias("their_lo"),
            col("hi").alias("their_hi"),
            "level",
            "children",
        )
        join_condition = expr(
            "tree = their_tree AND bucket = their_bucket AND their_lo <= lo AND hi <= their_hi"
        )
        siblings = struct(
            F.filter("children", lambda child: child["hi"] <= col("lo"))[
                "digest"
            ].alias("left"),
            F.filter("children", lambda child: child["lo"] >= col("hi"))[
                "digest"
            ].alias("right"),
        )
        step = when(
            col("level").isNotNull(), struct("level", siblings.alias("siblings"))
        )
        group_keys = [*_BUCKET_KEYS, "lo"]
        passthrough_aggs = (
            first(name).alias(name) for name in nodes.columns if name not in group_keys
        )
        return (
            nodes.join(ancestors, join_condition, "left")
            .withColumn("step", step)
            .groupBy(*group_keys)
            .agg(
                *passthrough_aggs,
                sort_array(collect_list("step"))["siblings"].alias("steps"),
            )
        )


@dataclass(frozen=True)
class Manifest:
    """Per-source Merkle trees (`sources`) and the top-level tree over their roots (`top`)."""

    sources: Forest
    top: Forest

    @classmethod
    def read(cls, directory: Location) -> "Manifest":
        """Load a saved manifest. Proofs and change detection do not need the original documents."""
        return cls(Forest.read(directory / "sources"), Forest.read(directory / "top"))

    def write(self, directory: Location) -> None:
        """Save the manifest as Parquet in a new directory, never overwriting an existing one."""
        self.sources.write(directory / "sources")
        self.top.write(directory / "top")

    @property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        row = self.top.roots().first()
        return row and row.digest

    def subroots(self) -> DataFrame:
        """Return each `source` with its document count (`documents`) and its `subroot`."""
        roots = self.sources.roots()
        return roots.selectExpr(
            "tree.source", "tree_size AS documents", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return the input leaves with `subroot`, `root` and `proof` columns added.

        A proof has one step per level up to the root, holding the `left` and `right` siblings.
        """
        empty_proof = array().cast(_PROOF_TYPE).alias("proof")
        top_paths = self.top.paths(
            self.top.roots().select("tree", col("digest").alias("root"), empty_proof)
        )
        subroot_proofs = top_paths.selectExpr(
            "source_tree AS tree", "digest AS subroot", "root", "proof"
        )
        proof_cols = "subroot", "root", "proof"
        return restore_columns(
            self.sources.paths(subroot_proofs).select("given.*", *proof_cols),
            *proof_cols,
        )

    def changes(self, leaves: DataFrame) -> DataFrame:
        """Diff `leaves` (doc_id, leaf) against the manifest and return each changed `doc_id`.

        `change` is `added` if the ID only gained rows (including duplicates), `removed` if it only
        lost rows, and `altered` otherwise. Rows with a null ID are grouped together.
        """
        added_clause = "WHEN min(surplus) > 0 THEN 'added'"
        removed_clause = "WHEN max(surplus) < 0 THEN 'removed'"
        return (
            leaves.selectExpr("doc_id", "leaf", "1 AS surplus")
            .union(self.sources.leaves.selectExpr("doc_id", "digest", "-1"))
            .groupBy("doc_id", "leaf")
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
            .groupBy("doc_id")
            .agg(
                expr(
                    f"CASE {added_clause} {removed_clause} ELSE 'altered' END AS change"
                )
            )
        )


def hash_documents(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> DataFrame:
    """Return each row's `doc_id`, `source` and `leaf`, hashing full texts without a shuffle."""
    return docs.select("doc_id", "source", leaf_digest(*fields).alias("leaf"))


def build_manifest(
    leaves: DataFrame, fan_out: int = FAN_OUT, band_levels: int = BAND_LEVELS
) -> Manifest:
    """Build a manifest from `leaves` (doc_id, source, leaf), as returned by `hash_documents`.

    Each source's leaves are sorted by doc_id. Each group of `fan_out` consecutive nodes (the last
    may be smaller) is reduced to the SHA-256 of its hex digests until one node remains; a single
    leaf is its own subroot. The subroots, sorted by the UTF-8 bytes of their source, are combined
    into the root in the same way.

    Null is treated as a source of its own, and null sources and IDs sort first. Every row is a
    leaf, including duplicates, and ties on doc_id are broken by `leaf`, so the root does not depend
    on partitioning or row order. Null, empty and very long texts affect only their leaf digest.
    Empty input has no root and no proofs. Other columns are returned with the proofs, except that
    existing `subroot`, `root` and `proof` columns are replaced.
    """
    if fan_out < 2 or band_levels < 1:
        raise ValueError(
            f"need fan_out >= 2 and band_levels >= 1, got {fan_out}, {band_levels}"
        )
    forest_args = fan_out, band_levels, Scratch(leaves.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    df = stash_columns(
        leaves, tree=struct("source"), doc_id=col("doc_id"), digest=col("leaf")
    )
    df = df.select("tree", "doc_id", "digest", struct("*").alias("given"))
    df = df.withColumn("given", col("given").dropFields("tree", "doc_id", "digest"))
    sources = Forest.grow(df, [asc("doc_id"), asc("digest")], *forest_args)
    subroots = sources.roots().selectExpr("0 AS tree", "tree AS source_tree", "digest")
    return Manifest(sources, Forest.grow(subroots, [asc("source_tree")], *forest_args))


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)
