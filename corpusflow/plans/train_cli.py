"""Command-line training entry point.

    python -m corpusflow.plans.train_cli --tables <folder> --out <folder> [--csv <file>]
        [--model bilstm|naive_bayes] [--epochs 10] [--batch-size 32] [--compact]

Takes the stored records, or those of a labelled CSV file, which are loaded into a raw
table under the output folder first.  Validates the labelled corpus, splits it by class (seed 42), fits the
vocabulary on training rows and trains the chosen model: the recurrent
network with early stopping, best-epoch checkpoints and learning-rate
halving, or the naive Bayes default.  Prints the per-epoch history or the
per-split metrics, and writes them next to the saved model.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import bilstm, text
from corpusflow.operators.bilstm_net import NetConfig
from corpusflow.operators.ingest import load_csv_corpus
from corpusflow.plans import training
from corpusflow.session import ensure_utc
from corpusflow.sources.tables import load_stop_words, read_table

COMPACT = NetConfig(embed_dim=32, lstm1=32, lstm2=16, dense=32)


def parse_args(argv: list[str]) -> argparse.Namespace:
    ap = argparse.ArgumentParser(description="Train a text classifier on the stored corpus.")
    ap.add_argument("--tables", required=True, help="folder holding raw_records and stop_words")
    ap.add_argument("--csv", help="labelled CSV file to train on instead of the stored records")
    ap.add_argument("--out", required=True, help="folder for the model, checkpoints and history")
    ap.add_argument("--model", choices=["bilstm", "naive_bayes"], default="bilstm")
    ap.add_argument("--epochs", type=int, default=10)
    ap.add_argument("--batch-size", type=int, default=32)
    ap.add_argument("--compact", action="store_true", help="32/32/16/32 layers instead of 128/128/64/64")
    return ap.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    ensure_utc(spark)
    sw = load_stop_words(spark, args.tables)
    raw = (load_csv_corpus(spark, args.csv, f"{args.out}/raw_records") if args.csv
           else read_table(spark, args.tables, "raw_records"))
    if args.model == "naive_bayes":
        _, result = training.train_text_classifier(raw, sw, f"{args.out}/model")
    else:
        training.validate_labels(raw)
        split = training.split_corpus(raw)
        vocab = text.fit_vocabulary(split.filter(F.col("split") == "train"), sw)
        vocab.write.mode("overwrite").parquet(f"{args.out}/vocabulary")
        seqs = text.encode_and_pad(split, sw, vocab).join(split.select("id", "label_raw", "split"), "id").persist()
        cfg = COMPACT if args.compact else NetConfig()
        _, result = bilstm.train_bilstm(seqs.filter(F.col("split") == "train"),
                                        seqs.filter(F.col("split") == "validation"), cfg, args.out,
                                        epochs=args.epochs, batch_size=args.batch_size)
    result.write.mode("overwrite").parquet(f"{args.out}/history")
    return result


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("corpusflow-train").getOrCreate()
    run(spark, args).show(truncate=False)


if __name__ == "__main__":
    main()
