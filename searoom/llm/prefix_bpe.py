"""Count the byte-level BPE tokens in every prefix of a text using dynamic programming.

Removing the last token from an encoding gives the encoding of a shorter prefix. If last[i] is the final
token of the first i bytes, then count[i] = count[i - length(last[i])] + 1, and last[i] can be derived from
earlier entries without running the encoder.
"""

import json
import math
import re

from tokenizers import Tokenizer

# These contractions form one pre-token only when complete. Truncated to two characters, they are two tokens.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Exclude the four ASCII separators, which Python treats as whitespace but Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class PrefixCounter:
    """Prefix token counter that matches a `tokenizers` byte-level BPE tokenizer with `add_special_tokens=False`."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        self._split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        # Rank tokens in BPE creation order: single bytes first, then one token per merge.
        ranks = {
            byte: rank
            for rank, byte in enumerate(
                t for t in config["model"]["vocab"] if len(t) == 1
            )
        }
        self._byte_token = dict(ranks)
        self._length = [1] * len(ranks)
        self._right_part = [-1] * len(ranks)
        self._merges_ending_in: list[dict[int, int]] = [{} for _ in ranks]
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    "Each token must be made by one merge of earlier tokens"
                )
            self._merges_ending_in[ranks[right]][ranks[left]] = ranks[left + right] = (
                len(ranks)
            )
            self._merges_ending_in.append({})
            self._length.append(len(left + right))
            self._right_part.append(ranks[right])

        # Cache the DP table of the latest pre-token, so the next can reuse the entries for their common prefix.
        self._piece = ""
        self._last = [-1]
        self._count = [0]

    def counts(self, text: str) -> list[int]:
        """Return the token count of text[:n] for n from 0 to len(text). Fastest when texts arrive in sorted order."""
        counts, start = [0], 0
        for special_match in self._specials.finditer(text):
            # A special token is encoded as ordinary text until it is complete.
            self._extend(counts, text[start : special_match.end() - 1])
            counts.append(counts[special_match.start()] + 1)
            start = special_match.end()
        self._extend(counts, text[start:])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix counts for ordinary text, encoding each pre-token separately."""
        prev_piece, prev_start, base_count, total = "", 0, 0, counts[-1]
        for piece, (start, end) in self._split(text):
            piece_counts = self._table(piece)
            prev_base_count, base_count, total = (
                base_count,
                total,
                total + piece_counts[-1],
            )
            if len(piece) == end - start:
                counts += [base_count + count for count in piece_counts[1:]]
            else:
                byte_offset = 0
                for character in text[start:end]:
                    byte_offset += len(character.encode())
                    counts.append(base_count + piece_counts[byte_offset])
            if piece in _LONG_CONTRACTIONS:
                counts[-2] = base_count + 2
            elif prev_piece and _WHITE_SPACE.fullmatch(text, prev_start, start + 1):
                # The pre-tokenizer splits off the last character of a whitespace run only if more text follows.
                whitespace_run = prev_piece + piece[: len(text[start].encode())]
                counts[start - end] = prev_base_count + self._table(whitespace_run)[-1]
            prev_piece, prev_start = piece, start

    def _table(self, piece: str) -> list[int]:
        """Return the token count for each prefix of a pre-token, in which each character represents one byte."""
        last_tokens = self._last
        counts = self._count
        common_prefix_len = 0
        for cached_byte, new_byte in zip(self._piece, piece):
            if cached_byte != new_byte:
                break
            common_prefix_len += 1
        del last_tokens[common_prefix_len + 1 :], counts[common_prefix_len + 1 :]
        self._piece = piece
        for end, byte in enumerate(piece[common_prefix_len:], common_prefix_len + 1):
            token = self._last_token(self._byte_token[byte], end)
            last_tokens.append(token)
            counts.append(counts[end - self._length[token]] + 1)
        return counts

    def _last_token(self, token: int, end: int) -> int:
        """Merge the token ending at `end` with its left neighbour until no BPE merge applies.

        As the preceding bytes are encoded, the left neighbour is successively each node on the right spine
        of their final token's merge tree. The token merges with the earliest such node whose merge with it
        ranks before the merge that absorbs the node into its parent.
        """
        while merges := self._merges_ending_in[token]:
            merged = token
            neighbour = self._last[end - self._length[token]]
            parent_rank = math.inf
            while neighbour >= 0:
                if merges.get(neighbour, parent_rank) < parent_rank:
                    merged = merges[neighbour]
                neighbour, parent_rank = self._right_part[neighbour], neighbour
            if merged == token:
                break
            token = merged
        return token


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or any(unsupported)
    ):
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer")
