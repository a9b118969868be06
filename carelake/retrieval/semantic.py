"""Embed text with a pretrained model for semantic search."""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from carelake.retrieval.embedders import Embedder, BatchEncoder, create_model_embedder

MODEL_FILES = ("model.onnx", "tokenizer.json")
MAX_MODEL_BYTES = 2**30


def create_sentence_embedder(spark: SparkSession, model_dir: str) -> Embedder:
    """A pretrained transformer, exported to ``model.onnx`` beside its ``tokenizer.json``.

    A text's vector is the mean of its token vectors. The executors need the packages
    ``onnxruntime`` and ``tokenizers``.
    """
    files = [
        spark.read.format("binaryFile").load(f"{model_dir}/{name}")
        for name in MODEL_FILES
    ]
    if sum(file.select("length").first()[0] for file in files) > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model in {model_dir} is too large to send to every executor"
        )
    weights, tokenizer_bytes = (
        bytes(file.select("content").first()[0]) for file in files
    )
    model_broadcast = spark.sparkContext.broadcast((weights, tokenizer_bytes.decode()))
    name = (
        f"sentence encoder {hashlib.sha256(weights + tokenizer_bytes).hexdigest()[:16]}"
    )
    return create_model_embedder(name, lambda: _load_encoder(*model_broadcast.value))


def _load_encoder(weights: bytes, tokenizer_json: str) -> BatchEncoder:
    try:
        import onnxruntime
        import tokenizers
    except ImportError as error:
        raise ImportError(
            "A sentence encoder needs onnxruntime and tokenizers"
        ) from error

    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.enable_padding()
    tokenizer.no_truncation()
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(weights, options)

    def encode(texts: Sequence[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(list(texts))
        ids = np.array([encoding.ids for encoding in encodings], dtype=np.int64)
        mask = np.array(
            [encoding.attention_mask for encoding in encodings], dtype=np.int64
        )
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        token_embeddings = session.run(
            None, {arg.name: inputs[arg.name] for arg in session.get_inputs()}
        )[0]
        return (token_embeddings * mask[:, :, None]).sum(axis=1)

    return encode
