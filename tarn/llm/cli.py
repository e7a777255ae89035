"""Prepare training data: each command reads one folder, applies one operator and writes a new folder.

Tables are Parquet. No command overwrites anything, and one that is stopped can be run again with a new output folder.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.errors import LakeError, MissingTableError, SchemaError
from tarn.llm import (
    chat,
    decontamination,
    embedding_dedup,
    jaccard_join,
    quality,
    secret_scan,
    substring_dedup,
    warc,
)
from tarn.llm.byte_bpe import ByteBpe, load_tokenizer
from tarn.llm.line_dedup import TemplateTree, remove_recurring_lines
from tarn.session import build_session
from tarn.storage.paths import Location
from tarn.storage.scratch import Scratch

TEMPLATES = {"brackets": chat.BRACKETS, "chat-ml": chat.CHAT_ML}
QUALITY_FILE = "quality.json"


@dataclass(frozen=True)
class Call:
    """The Spark session, scratch directory and parsed arguments of one command invocation."""

    spark: SparkSession
    scratch: Scratch
    args: argparse.Namespace

    def location(self, option: str) -> Location:
        return Location(self.spark, getattr(self.args, option))

    def read(self, *columns: str, option: str = "input") -> DataFrame:
        """Read the Parquet table at the path given by a CLI option, and validate that it has the required columns."""
        source = self.location(option)
        if not source.matches():
            raise MissingTableError(f"there is no table at {source}")
        df = self.spark.read.parquet(str(source))
        if missing := [name for name in columns if name not in df.columns]:
            raise SchemaError(f"{source} lacks the column {', '.join(missing)}")
        return df

    def documents(self) -> DataFrame:
        return self.read("doc_id", "text")


def train_quality(call: Call) -> None:
    """Fit a quality model to the documents that have a label."""
    labels = call.read("doc_id", "quality", option="labels")
    model = quality.train_quality_model(
        call.documents(), labels, call.args.max_documents, call.args.max_lines
    )
    call.location("output").create_file(QUALITY_FILE, model.to_json())


def filter_quality(call: Call) -> DataFrame:
    """Keep the documents that a quality model finds good."""
    model_file = call.location("model") / QUALITY_FILE
    if not model_file.exists():
        raise LakeError(f"{call.args.model} holds no quality model")
    return quality.keep_good(
        call.documents(),
        quality.QualityModel.from_json(model_file.read_text()),
        call.args.min_score,
    )


def dedup_lines(call: Call) -> DataFrame:
    """Drop the lines whose template recurs across documents."""
    tree = TemplateTree(call.args.depth, call.args.similarity, call.args.min_documents)
    return remove_recurring_lines(
        call.documents(), call.scratch, tree, call.args.keep_first
    )


def dedup_documents(call: Call) -> DataFrame:
    """Keep one document of each group of near copies."""
    operator = (
        jaccard_join.jaccard_join
        if call.args.report
        else jaccard_join.remove_near_duplicates
    )
    return operator(
        call.documents(), call.scratch, call.args.shingle_words, call.args.min_percent
    )


def dedup_passages(call: Call) -> DataFrame:
    """Cut the long passages that a document with a smaller id has too."""
    operator = (
        substring_dedup.duplicate_spans
        if call.args.report
        else substring_dedup.remove_duplicate_spans
    )
    return operator(call.documents(), call.scratch, call.args.min_words)


def dedup_embeddings(call: Call) -> DataFrame:
    """Group vectors by cosine, and mark the one to keep of each group."""
    return embedding_dedup.link_embeddings(
        call.read("vec_id", "embedding"), call.scratch, call.args.min_cosine
    )


def decontaminate(call: Call) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    operator = (
        decontamination.find_contamination
        if call.args.report
        else decontamination.remove_contaminated
    )
    match_options = {
        "window": call.args.window,
        "min_hit_percent": call.args.min_hit_percent,
    }
    return operator(
        call.documents(),
        call.read("item_id", "text", option="benchmark"),
        call.scratch,
        **match_options,
    )


def scan_secrets(call: Call) -> DataFrame:
    """List the possible credentials. Without a model all count as secrets, which gives the findings to review."""
    docs = call.read("doc_id", "text", call.args.path_column)
    if call.args.model:
        dictionary, forest = secret_scan.load_scanner(call.location("model"))
    else:
        dictionary = secret_scan.build_word_dictionary(docs)
        forest = secret_scan.SecretForest([], None)
    return forest.classify(
        secret_scan.find_candidates(docs, dictionary, call.args.path_column),
        call.args.min_score,
    )


def train_secrets(call: Call) -> None:
    """Fit a forest to findings whose is_secret was reviewed. The input is the corpus in which they were found."""
    reviewed_findings = call.read("shape", "context", "is_secret", option="findings")
    forest = secret_scan.train_secret_forest(reviewed_findings, call.args.max_findings)
    secret_scan.save_scanner(
        call.location("output"),
        secret_scan.build_word_dictionary(call.documents()),
        forest,
    )


def redact_secrets(call: Call) -> DataFrame:
    """Replace all findings but those whose is_secret is false."""
    findings = call.read(
        "doc_id", "text_hash", "start", "end", "is_secret", option="findings"
    )
    return secret_scan.redact(
        call.documents(),
        findings.filter("is_secret IS NOT FALSE"),
        call.args.replacement,
    )


def format_chat(call: Call) -> DataFrame:
    """Render conversations as training text with a loss mask."""
    turns = call.read("conv_id", "turn", "role", "text")
    template = TEMPLATES[call.args.template]
    return chat.format_conversations(
        turns, template, call.args.loss_roles, call.args.segment_turns
    )


def encode(call: Call) -> DataFrame:
    """Replace each text by its token ids."""
    codec = ByteBpe(call.spark, load_tokenizer(call.args.rank_file))
    return codec.encode(call.read("text"), call.args.offsets).drop("text")


def decode(call: Call) -> DataFrame:
    """Replace token ids by their text."""
    codec = ByteBpe(call.spark, load_tokenizer(call.args.rank_file))
    return (
        call.read("token_ids")
        .withColumn("text", codec.decode(F.col("token_ids")))
        .drop("token_ids")
    )


def write_warc(call: Call) -> None:
    """Write web pages as a sharded WARC archive."""
    warc.write_warc(
        call.read("page_id", "url", "html"),
        call.args.output,
        call.args.shards,
        call.args.max_file_bytes,
    )


def read_warc(call: Call) -> DataFrame:
    """Read an archive of write-warc, checking its digests and giving each revisit its payload."""
    return warc.resolve_revisits(
        call.scratch.keep(warc.read_warc(call.spark, call.args.input))
    )


def _value_option(default: int | float | str, help_text: str) -> dict[str, Any]:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: %(default)s)",
    }


def _flag_option(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


def _folder(help_text: str, required: bool = True) -> dict[str, Any]:
    return {"metavar": "FOLDER", "required": required, "help": help_text}


RANK_FILE_OPTION = {
    "metavar": "FILE",
    "help": "the tokenizer's ranks (default: the file in TOKENIZER_DIR)",
}

COMMANDS: dict[Callable[[Call], DataFrame | None], dict[str, dict[str, Any]]] = {
    train_quality: {
        "--labels": _folder("doc_id, and quality as 1 for good or 0 for bad"),
        "--max-documents": _value_option(
            quality.MAX_TRAINING_DOCUMENTS, "documents to fit to"
        ),
        "--max-lines": _value_option(quality.MAX_TRAINING_LINES, "lines to fit to"),
    },
    filter_quality: {
        "--model": _folder("the output of train-quality"),
        "--min-score": _value_option(
            quality.MIN_SCORE, "least score of a good document"
        ),
    },
    dedup_lines: {
        "--depth": _value_option(
            TemplateTree.depth, "leading tokens that lines of a template share"
        ),
        "--similarity": _value_option(
            TemplateTree.similarity, "share of a line's tokens that its template keeps"
        ),
        "--min-documents": _value_option(
            TemplateTree.min_documents, "documents from which a template recurs"
        ),
        "--keep-first": _flag_option("leave a template's lines in its first document"),
    },
    dedup_documents: {
        "--shingle-words": _value_option(
            jaccard_join.SHINGLE_WORDS, "words in a shingle"
        ),
        "--min-percent": _value_option(
            jaccard_join.MIN_JACCARD_PERCENT,
            "Jaccard similarity from which documents link",
        ),
        "--report": _flag_option(
            "write each document's group and number of links instead"
        ),
    },
    dedup_passages: {
        "--min-words": _value_option(
            substring_dedup.MIN_WORDS, "words in the shortest passage"
        ),
        "--report": _flag_option("write the spans and their sources instead"),
    },
    dedup_embeddings: {
        "--min-cosine": _value_option(
            embedding_dedup.MIN_COSINE, "cosine from which vectors link"
        )
    },
    decontaminate: {
        "--benchmark": _folder("item_id and text"),
        "--window": _value_option(
            decontamination.WINDOW_WORDS, "words in the shortest match"
        ),
        "--min-hit-percent": _value_option(
            decontamination.MIN_HIT_PERCENT,
            "share of matched words that taints a document",
        ),
        "--report": _flag_option("write all documents with their matches instead"),
    },
    scan_secrets: {
        "--model": _folder("the output of train-secrets", required=False),
        "--path-column": _value_option(
            "source", "the column that says where a document came from"
        ),
        "--min-score": _value_option(secret_scan.MIN_SCORE, "least score of a secret"),
    },
    train_secrets: {
        "--findings": _folder("the reviewed output of scan-secrets"),
        "--max-findings": _value_option(
            secret_scan.MAX_TRAINING_FINDINGS, "findings to fit to"
        ),
    },
    redact_secrets: {
        "--findings": _folder("the output of scan-secrets"),
        "--replacement": _value_option(
            "[REDACTED]", "what takes the place of a secret"
        ),
    },
    format_chat: {
        "--template": _value_option("brackets", "the control strings")
        | {"choices": list(TEMPLATES)},
        "--loss-roles": {
            "nargs": "+",
            "default": chat.LOSS_ROLES,
            "help": "the roles to train on",
        },
        "--segment-turns": {
            "type": int,
            "help": "cut conversations into rows of this many turns",
        },
    },
    encode: {
        "--rank-file": RANK_FILE_OPTION,
        "--offsets": _flag_option("add where each token starts and ends"),
    },
    decode: {"--rank-file": RANK_FILE_OPTION},
    write_warc: {
        "--shards": {
            "type": int,
            "help": "ranges of addresses (default: one per shuffle partition)",
        },
        "--max-file-bytes": _value_option(
            warc.MAX_FILE_BYTES, "compressed size at which a file is closed"
        ),
    },
    read_warc: {},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tarn.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    io_options = {
        "--input": _folder("what to read"),
        "--output": _folder("a folder that does not exist yet"),
    }
    for job, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, settings in (io_options | options).items():
            subparser.add_argument(name, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = build_session(f"tarn {args.command}")
    try:
        if Location(spark, args.output).exists():
            raise LakeError(f"{args.output} exists already")
        with Scratch(spark) as scratch:
            if (result_df := args.job(Call(spark, scratch, args))) is not None:
                result_df.write.parquet(args.output)
    except LakeError as error:
        print(f"tarn: {error}", file=sys.stderr)
        return 1
    return 0
