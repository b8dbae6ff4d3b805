"""Find personal data in texts: by exact forms, and by a tagger that knows looser ones.

E-mail addresses, IP addresses, card and phone numbers in their usual form are found by rule.
Those spans also train a character model, a bidirectional LSTM with a conditional random
field over its tags, on copies in which the spans are written in looser forms as well. The
model reads overlapping windows; every character takes its tag from the window in whose
middle it lies, and the tags of the whole text are joined to spans. All kinds hold a digit, an
at sign or ``(at)``, so reading starts there and goes on for as long as a span does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.session import ensure_package

KINDS = ("email", "ip", "card", "phone")
HALF = 32                   # windows are twice as long and start this far apart
MARGIN = 24                 # characters around a hint that must be read
# Labelled windows that the model is trained on, those with the smallest hashes.
TRAINING_WINDOWS = 1500
EPOCHS, BATCH, RATE = 10, 64, 0.02
EMBED, WIDTH = 10, 12
READ_AT_ONCE = 8192

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WRITTEN_AT = re.compile(r"\(at\)")
# Every plausible span holds one of these.
_HINT = re.compile(r"[0-9@]|\(at\)")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether a number ends in the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all spans in the usual forms, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _NAME_CHARS:
            start -= 1
        host = _HOST.match(text, at + 1)
        if start < at and host:
            found.append((start, host.end(), 0))
            free = host.end()
        free = max(free, at + 1)
        at = text.find("@", free)
    for m in _IP.finditer(text):
        # Leading zeros go first: Python refuses to read numbers of thousands of digits.
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def plausible(span: str, kind: int) -> bool:
    """Whether a loosely written span can be what the model takes it for."""
    if kind == 0:
        return bool(re.search(r"[a-z]", span, re.I)) and ("@" in span or "(at)" in span)
    numbers = re.findall(r"[0-9]+", span)
    digits = "".join(numbers)
    if any(c.isalpha() for c in span):
        return False
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def codes_of(text: str) -> np.ndarray:
    """Small numbers for characters: all digits are alike, and all that are not ASCII."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points < 128, points, 1).astype(np.int64)
    return np.where((codes >= 48) & (codes < 58), 48, codes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Bidirectional LSTM over characters with CRF transitions; tag 0 is outside."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        draw, tags = np.random.default_rng(3), len(KINDS) + 1
        make = lambda *shape: draw.normal(0, 0.2, shape).astype(np.float32)
        self.w = weights or {
            "embed": make(128, EMBED), "in0": make(EMBED, 4 * WIDTH), "in1": make(EMBED, 4 * WIDTH),
            "rec0": make(WIDTH, 4 * WIDTH), "rec1": make(WIDTH, 4 * WIDTH), "bias0": make(4 * WIDTH),
            "bias1": make(4 * WIDTH), "out": make(2 * WIDTH, tags), "out_bias": make(tags), "move": make(tags, tags)}

    def _run(self, codes: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for ``codes`` (window, place), and what backward needs."""
        w, (n, length) = self.w, codes.shape
        table = w["embed"] @ w[f"in{way}"] + w[f"bias{way}"]
        h, c = np.zeros((n, WIDTH), np.float32), np.zeros((n, WIDTH), np.float32)
        out, kept = np.empty((n, length, WIDTH), np.float32), []
        for t in range(length) if way == 0 else range(length - 1, -1, -1):
            z = table[codes[:, t]] + h @ w[f"rec{way}"]
            gates, new = _sigmoid(z[:, :3 * WIDTH]), np.tanh(z[:, 3 * WIDTH:])
            i, f, o = np.split(gates, 3, axis=1)
            kept.append((t, h, c, i, f, o, new))
            c = f * c + i * new
            h = o * np.tanh(c)
            out[:, t] = h
        return out, kept

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(codes, 0)[0], self._run(codes, 1)[0]], axis=2)
        return both @ self.w["out"] + self.w["out_bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores, move = self.emissions(codes), self.w["move"]
        best, back = scores[:, 0], []
        for t in range(1, codes.shape[1]):
            paths = best[:, :, None] + move
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient by every weight."""
        w, (n, length) = self.w, codes.shape
        runs = [self._run(codes, way) for way in (0, 1)]
        both = np.concatenate([r[0] for r in runs], axis=2)
        scores, move, rows = both @ w["out"] + w["out_bias"], w["move"], np.arange(n)
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + scores[:, t])
        for t in range(length - 1, 0, -1):
            behind.append(_log_sum(move + (behind[-1] + scores[:, t])[:, None, :], 2))
        behind, whole = behind[::-1], _log_sum(ahead[-1], 1)
        d_scores = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None, None])
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        own = scores[:, 0][rows, tags[:, 0]].sum()
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + move + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None]
            grad["move"] += np.exp(pair).sum(axis=0)
            np.subtract.at(grad["move"], (tags[:, t - 1], tags[:, t]), 1)
            own += scores[:, t][rows, tags[:, t]].sum() + move[tags[:, t - 1], tags[:, t]].sum()
        d_scores[rows[:, None], np.arange(length), tags] -= 1
        grad["out"] = both.reshape(-1, 2 * WIDTH).T @ d_scores.reshape(-1, d_scores.shape[2])
        grad["out_bias"] = d_scores.sum(axis=(0, 1))
        d_both = d_scores @ w["out"].T
        for way, (_, kept) in enumerate(runs):
            dh, dc = np.zeros((n, WIDTH), np.float32), np.zeros((n, WIDTH), np.float32)
            by_code = np.zeros((128, 4 * WIDTH), np.float32)
            for t, h, c, i, f, o, new in reversed(kept):
                dh = dh + d_both[:, t, way * WIDTH:(way + 1) * WIDTH]
                tanh_c = np.tanh(f * c + i * new)
                dc = dc + dh * o * (1 - tanh_c ** 2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
                grad[f"rec{way}"] += h.T @ dz
                np.add.at(by_code, codes[:, t], dz)
                dh, dc = dz @ w[f"rec{way}"].T, dc * f
            grad[f"bias{way}"] = by_code.sum(axis=0)
            grad[f"in{way}"] = w["embed"].T @ by_code
            grad["embed"] += by_code @ w[f"in{way}"].T
        return float(whole.sum() - own) / n, {k: g / n for k, g in grad.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam over shuffled batches, with a falling rate."""
        draw, step = np.random.default_rng(5), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        steps = epochs * -(-len(codes) // BATCH)
        for _ in range(epochs):
            order = draw.permutation(len(codes))
            for low in range(0, len(order), BATCH):
                part, step = order[low:low + BATCH], step + 1
                for k, g in self.gradients(codes[part], tags[part])[1].items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    rate = RATE * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                    self.w[k] = (self.w[k] - rate * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def loosened(span: str, kind: int, way: int) -> str:
    """A span as people write it to get past filters; ``way`` 0 leaves it alone."""
    forms = {0: (" @ ", "(at)"), 1: (" . ", ","), 2: (".", "/"), 3: ("", "00")}
    old = {0: "@", 1: ".", 2: "-" if "-" in span else " ", 3: "+"}[kind]
    return span if way == 0 else span.replace(old, forms[kind][way - 1])


def labelled_windows(text: str) -> Iterator[tuple[str, str]]:
    """Windows around rule spans and other digits, each with one tag digit per character."""
    spans = rule_spans(text)
    for n, (start, end, kind) in enumerate(spans):
        span = loosened(text[start:end], kind, (start + n) % 3)[:HALF + HALF // 2]
        left = text[max(0, start - (start * 7 + n) % HALF):start]
        whole = (left + span + text[end:end + 2 * HALF])[:2 * HALF]
        tags = "0" * len(left) + str(kind + 1) * len(span)
        # A neighbour inside the window would be labelled as outside.
        if not any(a < end + 2 * HALF and b > start - HALF and (a, b) != (start, end) for a, b, _ in spans):
            yield whole.ljust(2 * HALF), tags[:2 * HALF].ljust(2 * HALF, "0")
    hint = _SIGN.search(text)
    if hint and not spans:
        start = max(0, hint.start() - HALF)
        yield text[start:start + 2 * HALF].ljust(2 * HALF), "0" * 2 * HALF


def trained_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger fitted to ``TRAINING_WINDOWS`` windows of the column ``text``, if there are any."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for t in batch.column(0).to_pylist() if t and _SIGN.search(t) for w in labelled_windows(t)]
            yield pa.RecordBatch.from_arrays([pa.array([w[k] for w in found], pa.string()) for k in (0, 1)], ["window", "tags"])

    rows = (docs.select("text").mapInArrow(collect, "window string, tags string")
            .orderBy(F.xxhash64("window", "tags"), "window", "tags").limit(TRAINING_WINDOWS).collect())
    if not rows:
        return None
    tagger = Tagger()
    tagger.train(np.stack([codes_of(r.window) for r in rows]), np.array([[int(c) for c in r.tags] for r in rows]))
    return tagger


def model_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """``(start, end, kind)`` of what the tagger finds in each text."""
    codes, windows = [codes_of(t) for t in texts], []
    for text, c in zip(texts, codes):
        written = np.array([m.start() for m in _WRITTEN_AT.finditer(text)], np.int64)
        hints = np.concatenate([np.flatnonzero((c == 48) | (c == 64)), written])
        near = np.unique(np.concatenate([(hints + d) // HALF for d in (-MARGIN, 0, MARGIN)]))
        windows.append(np.unique(np.concatenate([near - 1, near])))
    tags = [np.zeros(len(c) + 1, np.int64) for c in codes]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
    wanted = list(zip(owner.tolist(), np.concatenate([np.zeros(0, np.int64), *windows]).tolist()))
    known = set(wanted)
    while wanted:
        some, wanted = wanted[:READ_AT_ONCE], wanted[READ_AT_ONCE:]
        cut = np.full((len(some), 2 * HALF), 32, np.int64)
        for row, (k, w) in enumerate(some):
            a = max(0, w * HALF)
            part = codes[k][a:max(0, (w + 2) * HALF)]
            cut[row, a - w * HALF:a - w * HALF + len(part)] = part
        middle = tagger.decode(cut)[:, HALF // 2:HALF // 2 + HALF]
        for found, (k, w) in zip(middle, some):
            a = w * HALF + HALF // 2
            part = tags[k][max(a, 0):max(a + HALF, 0)]
            part[:] = found[max(-a, 0):][:len(part)]
            # A span that reaches the edge goes on in the next window.
            for tag, beside in ((found[0], w - 1), (found[-1], w + 1)):
                if tag and -1 <= beside <= len(codes[k]) // HALF and (k, beside) not in known:
                    known.add((k, beside))
                    wanted.append((k, beside))
    out = []
    for text, own in zip(texts, tags):
        own[-1] = 0
        edges = np.flatnonzero(np.diff(own, prepend=0))
        spans = []
        for start, end in zip(edges.tolist(), edges[1:].tolist()):
            # A span takes in the whole words and numbers that it touches, and no more.
            while start < end and not text[start].isalnum():
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            while 0 < start < end and text[start - 1].isalnum():
                start -= 1
            while start < end < len(text) and text[end].isalnum():
                end += 1
            if start < end and (not spans or start >= spans[-1][1]):
                kind = int(np.bincount(own[start:end][own[start:end] > 0], minlength=1).argmax()) - 1
                if kind >= 0 and plausible(text[start:end], kind):
                    spans.append((start, end, kind))
        out.append(spans)
    return out


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)``, one row per row of ``docs``.

    ``spans`` is an array of ``(kind, start, end, by_rule)`` in code points, end exclusive,
    sorted by start, then by kind in the order of ``KINDS``. Spans of the model are added where they touch no rule
    span. Null and empty texts have none. Repeated rows are read each by itself.
    """
    ensure_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tagger = trained_tagger(rows)
    weights = docs.sparkSession.sparkContext.broadcast(tagger.w if tagger else None)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans: list[list] = [[] for _ in texts]
            some = [k for k, t in enumerate(texts) if t and _HINT.search(t)]
            for low in range(0, len(some), 500):
                part = some[low:low + 500]
                more = model_spans([texts[k] for k in part], Tagger(weights.value)) if weights.value else [[]] * len(part)
                for k, added in zip(part, more):
                    sure = rule_spans(texts[k])
                    new = [(a, b, kind) for a, b, kind in added if not any(a < d and c < b for c, d, _ in sure)]
                    both = [(*s, True) for s in sure] + [(*s, False) for s in new]
                    spans[k] = [{"kind": KINDS[kind], "start": a, "end": b, "by_rule": rule}
                                for a, b, kind, rule in sorted(both, key=lambda s: (s[0], s[2]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span_type)], ["id", "spans"])

    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "spans array<struct<kind:string,start:long,end:long,by_rule:boolean>>")
