"""Find personal data with patterns and a semi-Markov conditional random field.

Plain patterns find e-mail addresses, IP addresses, card numbers and phone numbers that stand
alone. Where several stand side by side, a greedy pattern runs through them and fails its checks.
There, a semi-Markov model scores whole candidate spans and chooses boundaries and kinds jointly
by dynamic programming over spans of bounded length. It is trained on the corpus itself: spans
that the patterns find alone are put side by side, so that the right segmentation is known.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import texts as tx

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    # A match can only start where its digits do, which the pattern says to save time on long numbers.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBERS = re.compile(r"[+0-9][+\x20().0-9-]*")
ATOMS = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.DOTALL)
MAX_ATOMS = 24
SAMPLE = 4000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def holds(kind: str, value: str) -> bool:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in value.split(".")))
    digits = re.sub(r"[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def emails(text: str) -> list[Span]:
    """Matches of the e-mail pattern, found from each ``@`` outward, in time linear in the text."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            out.append(("email", start, done))
        at = text.find("@", done)
    return out


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass their check, by kind and start."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    found["email"] = emails(text)
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for kind, pattern in PATTERNS.items():
            if kind == "ip" and run[0].count(".") < 3:
                continue
            found[kind] += [(kind, m.start(), m.end()) for m in pattern.finditer(text, run.start(), run.end()) if holds(kind, m[0])]
    return [s for kind in KINDS for s in found[kind]]


def zones(text: str) -> list[tuple[int, int]]:
    """Stretches of neighbouring chunks, one space apart, that hold a digit or an ``@``."""
    out: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]", text):
        at = m.start()
        if out and at < out[-1][1]:
            continue
        start = at
        floor = out[-1][1] if out else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        end = at
        while end < len(text) and not text[end].isspace():
            end += 1
        near = out and start - out[-1][1] == 1 and text[start - 1] == " "
        out[-1:] = [(out[-1][0], end)] if near else [*out[-1:], (start, end)]
    return out


@dataclass
class Lattice:
    """All ways to read a zone: atoms that stand for themselves and candidate spans of each kind."""

    text: str
    edges: list[int] = field(default_factory=list)
    into: list[list[tuple[int, str, tuple[float, ...]]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        atoms = [m.span() for m in ATOMS.finditer(self.text)]
        self.edges = [0, *(end for _, end in atoms)]
        self.into = [[] for _ in self.edges]
        for i, (start, end) in enumerate(atoms):
            atom = self.text[start:end]
            self.into[i + 1].append((i, "other", (1.0, len(atom) / 4 if atom.isdigit() else 0.0, float(atom == "@"))))
            if not (atom[0].isalnum() or atom[0] in "+_%-."):
                continue
            for j in range(i + 1, min(i + MAX_ATOMS, len(atoms)) + 1):
                value = self.text[start:self.edges[j]]
                for kind in KINDS:
                    if (EMAIL if kind == "email" else PATTERNS[kind]).fullmatch(value) and holds(kind, value):
                        self.into[j].append((i, kind, self.features(start, self.edges[j], j - i)))

    def features(self, start: int, end: int, atoms: int) -> tuple[float, ...]:
        """Of a whole span: constant, length, spaces inside, and whether it is cut out of a longer chunk."""
        value = self.text[start:end]
        before, after = self.text[start - 1:start], self.text[end:end + 1]
        return (1.0, atoms / 8, float(value.count(" ")), float(before.isalnum() or before in tuple("+-.@_")), float(after.isalnum() or after in tuple("-@_")))


@dataclass
class SpanModel:
    """Weights of the span features of each kind."""

    weights: dict[str, list[float]] = field(default_factory=lambda: {
        "other": [0.0] * 3, **{kind: [0.0] * 5 for kind in KINDS}})

    def score(self, kind: str, features: tuple[float, ...]) -> float:
        return sum(w * f for w, f in zip(self.weights[kind], features))

    def decode(self, lattice: Lattice) -> list[Span]:
        """The spans of the best-scoring segmentation."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for into in lattice.into[1:]:
            best.append(max((best[i][0] + self.score(kind, f), i, kind) for i, kind, f in into))
        out, j = [], len(best) - 1
        while j:
            _, i, kind = best[j]
            if kind != "other":
                out.append((kind, lattice.edges[i], lattice.edges[j]))
            j = i
        return out[::-1]

    def gradient(self, lattice: Lattice, truth: set[Span]) -> dict[str, list[float]]:
        """Features of the true segmentation less those expected under the model."""
        n = len(lattice.into)
        forward, backward = [0.0] * n, [-math.inf] * n
        backward[-1] = 0.0
        scores = [[self.score(kind, f) for _, kind, f in into] for into in lattice.into]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        for j in range(1, n):
            total = -math.inf
            for (i, _, _), s in zip(lattice.into[j], scores[j]):
                total = add(total, forward[i] + s)
            forward[j] = total
        for j in range(n - 1, 0, -1):
            for (i, _, _), s in zip(lattice.into[j], scores[j]):
                backward[i] = add(backward[i], backward[j] + s)
        inside = [False] * (lattice.edges[-1] + 1)
        for _, start, end in truth:
            inside[start:end] = [True] * (end - start)
        slope = {kind: [0.0] * len(w) for kind, w in self.weights.items()}
        for j in range(1, n):
            for (i, kind, f), s in zip(lattice.into[j], scores[j]):
                start, end = lattice.edges[i], lattice.edges[j]
                true = not inside[start] if kind == "other" else (kind, start, end) in truth
                gap = true - math.exp(forward[i] + s + backward[j] - forward[-1])
                for k, x in enumerate(f):
                    slope[kind][k] += gap * x
        return slope

    def fit(self, examples: list[tuple[str, set[Span]]], rounds: int = 60, rate: float = 0.5, decay: float = 0.01) -> SpanModel:
        """Raise the likelihood of the examples by gradient steps with a squared penalty."""
        lattices = [(Lattice(text), truth) for text, truth in examples]
        for _ in range(rounds if lattices else 0):
            step = {kind: [-decay * w for w in ws] for kind, ws in self.weights.items()}
            for lattice, truth in lattices:
                for kind, slope in self.gradient(lattice, truth).items():
                    for k, x in enumerate(slope):
                        step[kind][k] += x / len(lattices)
            for kind, slope in step.items():
                self.weights[kind] = [w + rate * x for w, x in zip(self.weights[kind], slope)]
        return self

    def added(self, text: str, known: list[Span]) -> list[Span]:
        """Spans that the patterns missed: those of the best segmentation that touch no known one."""
        out = []
        for start, end in zones(text):
            inside = [s for s in known if s[1] < end and s[2] > start]
            rest, last = [], start
            for _, a, b in sorted(inside, key=lambda s: s[1]):
                rest.append(text[last:max(a, last)])
                last = max(last, b)
            rest = "".join([*rest, text[last:end]])
            if sum(c.isdigit() for c in rest) < 4 and "@" not in rest:
                continue
            for kind, a, b in self.decode(Lattice(text[start:end])):
                if all(start + b <= s[1] or start + a >= s[2] for s in inside):
                    out.append((kind, start + a, start + b))
        return out


def examples(alone: list[str], seed: int = 0, count: int = 300) -> list[tuple[str, set[Span]]]:
    """Zones put together from one to four stretches whose patterns' spans are known."""
    rng, out = random.Random(seed), []
    for _ in range(count if alone else 0):
        text, truth = "", set()
        for value in rng.choices(alone, k=rng.randint(1, 4)):
            text += " " * bool(text)
            truth |= {(kind, len(text) + a, len(text) + b) for kind, a, b in pattern_spans(value)}
            text += value
        out.append((text, truth))
    return out


def is_clear(zone: str) -> bool:
    """Whether the patterns read a zone beyond doubt: one span holds all its digits, or none could."""
    found = pattern_spans(zone)
    if not found:
        return all(kind == "other" for into in Lattice(zone).into for _, kind, _ in into)
    _, start, end = found[0]
    return len(found) == 1 and not re.search("[0-9@]", zone[:start] + zone[end:])


def _alone(texts: pa.Array) -> pa.Array:
    """Short zones that the patterns read beyond doubt."""
    out = []
    for text in texts.to_pylist():
        found = (text[a:b] for a, b in zones(text or "") if 4 <= b - a <= 60)
        out.append([z for z in found if sum(map(str.isdigit, z)) >= 4 and is_clear(z)])
    return pa.array(out, pa.list_(pa.string()))


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> SpanModel:
    """Fit the span model on at most ``sample`` short zones of the corpus, chosen by hash.

    Kinds share the sample evenly, as does what holds no personal data. Without any zone the
    model keeps its initial weights.
    """
    zone = F.explode(tx.computed(_alone, "array<string>", F.col(text))).alias("zone")
    rows = docs.select(zone).distinct().orderBy(F.xxhash64("zone"), "zone").limit(sample).collect()
    groups: dict[str, list[str]] = {}
    for (value,) in rows:
        found = pattern_spans(value)
        groups.setdefault(found[0][0] if found else "other", []).append(value)
    most = max(map(len, groups.values()), default=0)
    even = [value for _, values in sorted(groups.items()) for value in (values * (most // len(values) + 1))[:most]]
    return SpanModel().fit(examples(even))


def find_spans(text: Column, model: SpanModel) -> Column:
    """Array of the spans of a text: ``kind``, ``start``, ``end`` (code points) and ``pattern``.

    Spans are ordered by kind (e-mail, IP, card, phone) and start. ``pattern`` is false for those
    that the model added. Null and empty texts have none.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])

    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            value = value.as_py() or ""
            known = pattern_spans(value)
            both = [(*s, True) for s in known] + [(*s, False) for s in model.added(value, known)]
            out.append([dict(zip(("kind", "start", "end", "pattern"), s)) for s in sorted(both, key=lambda s: (KINDS.index(s[0]), s[1]))])
        return pa.array(out, pa.list_(kind))

    return tx.computed(spans, "array<struct<kind:string,start:int,end:int,pattern:boolean>>", text)


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Overlapping spans are masked as one, from the first start to the last end, under the first one's kind.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda done, s: F.when(s.start >= done.at, F.struct(
        F.concat(done.out, F.substring(text, done.at + 1, s.start - done.at), F.lit("<"), s.kind, F.lit(">")).alias("out"),
        s.end.alias("at"))).otherwise(F.struct(done.out.alias("out"), F.greatest(done.at, s.end).alias("at")))
    finish = lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)
