"""Detect duplicate fingerprints across blocks with a butterfly network that bounds the packets sent per block.

Blocks and buckets share one node ID space. Each hop is a shuffle that replaces one digit of a fingerprint's current
node ID with that digit of its target bucket, deduplicating fingerprints at every node. This limits each task's fan-in
and fan-out to ``radix``, regardless of skew. Responses follow the reverse path, with one bit per fingerprint.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from backhaul.llm.batches import flatten_bytes

_REQUEST_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "fingerprints": pa.binary(),
        "routes": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"asker": pa.int32(), "teller": pa.int32(), "repeated": pa.binary()}
)
PACKETS = from_arrow_schema(_REQUEST_SCHEMA)
_ANSWERS = from_arrow_schema(_RESPONSE_SCHEMA)


@dataclass(frozen=True)
class Butterfly:
    """A butterfly network of ``radix ** hops`` nodes, each reachable from any other in ``hops`` shuffles."""

    radix: int
    hops: int

    @classmethod
    def spanning(cls, min_nodes: int, fan_out: int) -> "Butterfly":
        """Build a network of at least ``min_nodes`` within the ``fan_out`` limit, minimizing hops and then nodes."""
        if fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")
        hops = next(hops for hops in count(1) if fan_out**hops >= min_nodes)
        return cls(next(radix for radix in count(1) if radix**hops >= min_nodes), hops)

    @property
    def places(self) -> int:
        """The number of nodes, which is also the number of blocks and of buckets."""
        return self.reach(0)

    def reach(self, hop: int) -> int:
        """Return the number of buckets still reachable after ``hop`` hops. A route is an index into these buckets."""
        return self.radix ** (self.hops - hop)

    def dealt(self, df: DataFrame, place: str) -> GroupedData:
        """Group by the node ID column ``place``, with one partition per node regardless of the shuffle setting."""
        return df.repartitionById(self.places, place).groupBy(place)

    def answers(self, requests_df: DataFrame, hop: int = 1) -> GroupedData:
        """Route requests through the network and return the responses for ``Tally.repeats``, grouped by requester."""
        by_receiver = self.dealt(requests_df, "receiver")
        if hop == self.hops:
            responses_df = by_receiver.applyInArrow(
                lambda requests: self._answer(
                    hop, requests, _RESPONSE_SCHEMA.empty_table()
                ),
                _ANSWERS,
            )
        else:
            forwarded_df = by_receiver.applyInArrow(
                lambda requests: self._tally(hop, requests).packets(), PACKETS
            )
            responses_df = by_receiver.cogroup(
                self.answers(forwarded_df, hop + 1)
            ).applyInArrow(
                lambda requests, responses: self._answer(hop, requests, responses),
                _ANSWERS,
            )
        return self.dealt(responses_df, "asker")

    def _tally(self, hop: int, requests: pa.Table) -> "Tally":
        fingerprints = flatten_bytes(requests["fingerprints"].combine_chunks())[0].view(
            np.uint64
        )
        routes = flatten_bytes(requests["routes"].combine_chunks())[0].view(
            np.min_scalar_type(self.reach(hop))
        )
        routes = routes if len(routes) else np.zeros(len(fingerprints), np.uint8)
        return Tally(self, hop, requests["receiver"][0].as_py(), fingerprints, routes)

    def _answer(self, hop: int, requests: pa.Table, responses: pa.Table) -> pa.Table:
        tally = self._tally(hop, requests)
        offsets = flatten_bytes(requests["fingerprints"].combine_chunks())[1]
        sender_masks = zip(
            requests["sender"].to_pylist(),
            np.split(tally.repeats(responses), offsets[1:-1] // 8),
        )
        rows = [
            (sender, tally.place, np.packbits(mask).tobytes())
            for sender, mask in sender_masks
            if mask.any()
        ]
        return _table(rows, _RESPONSE_SCHEMA)


class Tally:
    """Fingerprint counts and remaining routes at node ``place`` after ``hop`` hops."""

    def __init__(
        self,
        network: Butterfly,
        hop: int,
        place: int,
        fingerprints: np.ndarray,
        routes: np.ndarray,
    ):
        self._network = network
        self._hop = hop
        self.place = place
        fingerprint_order = np.argsort(fingerprints)
        self._order = fingerprint_order[
            np.argsort(routes[fingerprint_order], kind="stable")
        ]
        fingerprints = fingerprints[self._order]
        routes = routes[self._order]
        is_first = np.ones(len(routes), bool)
        is_first[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            routes[1:] != routes[:-1]
        )
        self._fingerprints = fingerprints[is_first]
        self._routes = routes[is_first]
        self._counts = np.diff(np.flatnonzero(is_first), append=len(routes))

    def packets(self) -> pa.Table:
        """Build one request packet of distinct fingerprints per next-hop node."""
        stride = self._network.reach(self._hop + 1)
        next_routes = (
            (self._routes % stride).astype(np.min_scalar_type(stride))
            if stride > 1
            else self._routes[:0]
        )
        spans = self._shares().items()
        rows = [
            (
                self.place,
                dst,
                self._fingerprints[span].tobytes(),
                next_routes[span].tobytes(),
            )
            for dst, span in spans
        ]
        return _table(rows, _REQUEST_SCHEMA)

    def repeats(self, responses: pa.Table) -> np.ndarray:
        """Return a mask, in input order, of fingerprints duplicated locally or flagged in ``responses``."""
        is_duplicate = self._counts > 1
        spans = self._shares() if len(responses) else {}
        for response in responses.to_pylist():
            span = spans[response["teller"]]
            bitmap = np.frombuffer(response["repeated"], np.uint8)
            is_duplicate[span] |= np.unpackbits(
                bitmap, count=span.stop - span.start
            ).view(bool)
        mask = np.empty(len(self._order), bool)
        mask[self._order] = np.repeat(is_duplicate, self._counts)
        return mask

    def _shares(self) -> dict[int, slice]:
        """Map each next-hop node to its slice of the distinct fingerprints."""
        radix = self._network.radix
        stride = self._network.reach(self._hop + 1)
        base_node = self.place - self.place // stride % radix * stride
        bounds = pairwise(
            np.searchsorted(self._routes, np.arange(radix + 1) * stride).tolist()
        )
        return {
            base_node + digit * stride: slice(low, high)
            for digit, (low, high) in enumerate(bounds)
            if low < high
        }


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
