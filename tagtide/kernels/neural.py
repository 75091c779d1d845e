"""Batch inference with an ONNX text classifier."""

import numpy as np

_WINDOWS_PER_CALL = 64


class TextClassifier:
    """A model that maps ``input_ids`` and ``attention_mask`` to one row of logits per input."""

    def __init__(self, model: bytes, tokenizer_json: str, window: int):
        # Optional dependencies: only jobs that use a neural model need them.
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model, options)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window - self._tokenizer.num_special_tokens_to_add(False)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._text_tokens)
        encoding = self._tokenizer.post_process(encoding)
        return [window.ids for window in (encoding, *encoding.overflowing)]

    def _logits(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]

    def probabilities(self, texts: list[str], n_labels: int) -> np.ndarray:
        """Return class probabilities per text. Long texts use the length-weighted mean of their windows' logits."""
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        windows.sort(key=lambda window: len(window[1]))
        logits = np.zeros((len(texts), n_labels))
        weights = np.zeros((len(texts), 1))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            rows, ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
            lengths = np.array([[max(len(window), 1)] for window in ids])
            np.add.at(logits, list(rows), self._logits(ids) * lengths)
            np.add.at(weights, list(rows), lengths)
        exp_logits = np.exp((logits - logits.max(axis=1, keepdims=True)) / weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
