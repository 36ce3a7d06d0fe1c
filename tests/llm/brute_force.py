"""Brute-force reference implementations of the LLM corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lowered(text):
    return (text or "").encode().lower().decode()


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def distinct_oldest_first(rows):
    """Return the distinct rows sorted by ID, with null IDs last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def contamination(rows, items, width=13):
    patterns = defaultdict(set)
    for item_id, text in items:
        if words := ALPHANUMERIC.findall(lowered(text)):
            for window in windows(words, min(width, len(words))):
                patterns[window].add(item_id)
    for doc_id, text in rows:
        words = ALPHANUMERIC.findall(lowered(text))
        hit_positions = set()
        item_ids = set()
        for length in {len(pattern) for pattern in patterns}:
            for start, window in enumerate(windows(words, length)):
                if window in patterns:
                    hit_positions.update(range(start, start + length))
                    item_ids |= patterns[window] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), contaminated, sorted(
            map(str, item_ids)
        )


def find_similarity_clusters(rows, width=5, percent=80):
    shingles = []
    for _, text in rows:
        words = WORD.findall(lowered(text))
        shingles.append(set(windows(words, min(width, len(words)))) if words else set())
    clusters = [{row} for row in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update([a, b])
            if clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                for member in clusters[b]:
                    clusters[member] = clusters[a]
    for row, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in clusters[row]} - {None}
        yield doc_id, len(shingles[row]), min(ids, default=None), link_counts[row]


def earlier_repeats(sequences):
    """Return each suffix's longest common prefix length with any earlier suffix, per sequence."""
    seen, repeats = defaultdict(list), []
    for sequence in sequences:
        repeats.append([])
        for start, symbol in enumerate(sequence):
            suffix = sequence[start:]
            repeats[-1].append(
                max((common_prefix(suffix, prev) for prev in seen[symbol]), default=0)
            )
            seen[symbol].append(suffix)
    return repeats


def common_prefix(one, other):
    mismatches = (i for i, (a, b) in enumerate(zip(one, other)) if a != b)
    return next(mismatches, min(len(one), len(other)))


def deduplicate_lines(rows, min_lines=1, min_chars=20):
    docs = [row for row in distinct_oldest_first(rows) if row[1] is not None]
    doc_lines = [text.split("\n") for _, text in docs]
    results = {}
    for doc, lines, repeats in zip(docs, doc_lines, earlier_repeats(doc_lines)):
        deleted = set()
        for start, length in enumerate(repeats):
            if (
                length >= min_lines
                and len("".join(lines[start : start + length])) >= min_chars
            ):
                deleted.update(range(start, start + length))
        remaining_lines = (line for i, line in enumerate(lines) if i not in deleted)
        results[doc] = sorted(deleted), "\n".join(remaining_lines)
    return [(row[0], *results.get(row, ([], None))) for row in rows]


def deduplicate_passages(rows, width):
    seen, results = set(), {}
    for row in distinct_oldest_first(rows):
        words, removed = WORD.findall(row[1] or ""), set()
        for start, window in enumerate(windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results[row] = len(words), len(removed), remaining_words
    return [(row[0], *results[row]) for row in rows]


def compute_text_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated = set()
    for start, window in enumerate(windows(words, 5)):
        if ngram_counts[window] > 1:
            repeated.update(range(start, start + 5))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def passes_luhn(digits):
    terms = (int(digit) * (i % 2 + 1) for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def find_pii_spans(text):
    spans = []
    for kind, pattern in PII_PATTERNS.items():
        for match in (
            re.finditer(pattern, text) if kind != "email" or "@" in text else ()
        ):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def allocate_word_targets(sizes, weights, scale=1.5, max_copies=2):
    """Allocate the word budget by weight, redistributing it until no source exceeds its cap."""
    capped = {}
    while True:
        budget = scale * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            s: max_copies * sizes[s]
            for s, share in shares.items()
            if share > max_copies * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
