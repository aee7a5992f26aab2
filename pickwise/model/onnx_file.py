"""Export a network as a self-contained ONNX file that any ONNX runtime can load without this library."""

from __future__ import annotations

from functools import reduce

import numpy as np

from pickwise.game import DRAFT_SIZE, TEAM_SIZE
from pickwise.model.network import Network, neighbor_weights

PICKS_INPUT = "feature_hero_picks"
PROBABILITY_OUTPUT = "output_win_probability"

# ONNX IR version, opset version and tensor element type codes.
_IR_VERSION, _OPERATOR_SET = 7, 14
_FLOAT, _INT32 = 1, 6

# Field numbers from onnx.proto for the fields used here, by message type.
_PROTO_FIELD_NUMBERS = {
    "model": {"ir_version": 1, "producer_name": 2, "graph": 7, "opset_import": 8},
    "operator_set": {"version": 2},
    "graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "node": {"input": 1, "output": 2, "op_type": 4},
    "tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "value": {"name": 1, "type": 2},
    "type": {"tensor_type": 1},
    "tensor_type": {"elem_type": 1, "shape": 2},
    "shape": {"dim": 1},
    "dimension": {"dim_value": 1, "dim_param": 2},
}


def to_onnx(network: Network) -> bytes:
    """Serialize an ONNX model mapping a batch of drafts (ten int32 hero ids) to float32 radiant win probabilities."""
    architecture = network.architecture
    tensors = network.tensors
    graph = _GraphBuilder()

    def add_linear_relu(layer: str, inputs: str) -> str:
        weighted = graph("MatMul", inputs, tensors[f"{layer}.weight"].T)
        return graph("Relu", graph("Add", weighted, tensors[f"{layer}.bias"]))

    def add_head(hidden: str) -> str:
        for layer in range(len(architecture.dense_layers)):
            hidden = add_linear_relu(f"dense.{layer}", hidden)
        return graph(
            "Add",
            graph("MatMul", hidden, tensors["output.weight"][0]),
            tensors["output.bias"],
        )

    slots = graph("Gather", tensors["embedding"], PICKS_INPUT)
    for block in (
        f"graph.{block_idx}" for block_idx in range(len(architecture.graph_layers))
    ):
        messages = [
            graph(
                "MatMul",
                mix_weight * neighbor_weights(link),
                add_linear_relu(f"{block}.{link}", slots),
            )
            for link, mix_weight in zip(
                architecture.links, tensors[f"{block}.mix.weight"]
            )
        ]
        slots = reduce(
            lambda acc, term: graph("Add", acc, term),
            [*messages, tensors[f"{block}.mix.bias"]],
        )
    team_diff = graph(
        "Flatten",
        graph("MatMul", np.repeat([[1, -1]], TEAM_SIZE, axis=1), graph("Relu", slots)),
    )
    logits = add_head(team_diff)
    if architecture.is_symmetric:
        logits = graph("Sub", logits, add_head(graph("Neg", team_diff)))
    # Avoid the Sigmoid operator: runtimes approximate it and lose all precision for very small probabilities.
    graph(
        "Reciprocal",
        graph("Add", graph("Exp", graph("Neg", logits)), np.ones(1)),
        result=PROBABILITY_OUTPUT,
    )

    signature = {
        "input": _encode_value_info(PICKS_INPUT, _INT32, DRAFT_SIZE),
        "output": _encode_value_info(PROBABILITY_OUTPUT, _FLOAT),
    }
    graph_proto = _encode_message(
        "graph",
        node=graph.nodes,
        name="win_probability",
        initializer=graph.constants,
        **signature,
    )
    opset = _encode_message("operator_set", version=_OPERATOR_SET)
    return _encode_message(
        "model",
        ir_version=_IR_VERSION,
        producer_name="pickwise",
        graph=graph_proto,
        opset_import=opset,
    )


class _GraphBuilder:
    """Builds an ONNX graph. Each call adds a node with named values or arrays as inputs and returns its output name."""

    def __init__(self):
        self.nodes, self.constants = [], []

    def __call__(
        self, op_type: str, *operands: str | np.ndarray, result: str | None = None
    ) -> str:
        input_names = [
            operand if isinstance(operand, str) else self._constant(operand)
            for operand in operands
        ]
        result = result or f"value_{len(self.nodes)}"
        self.nodes.append(
            _encode_message("node", input=input_names, output=result, op_type=op_type)
        )
        return result

    def _constant(self, array: np.ndarray) -> str:
        name = f"constant_{len(self.constants)}"
        raw_data = array.astype("<f4").tobytes()
        self.constants.append(
            _encode_message(
                "tensor",
                dims=list(array.shape),
                data_type=_FLOAT,
                name=name,
                raw_data=raw_data,
            )
        )
        return name


def _encode_value_info(name: str, element_type: int, *dim_sizes: int) -> bytes:
    """Encode the ValueInfoProto for a graph input or output with a dynamic batch dimension."""
    dims = [
        _encode_message("dimension", dim_param="drafts"),
        *(_encode_message("dimension", dim_value=size) for size in dim_sizes),
    ]
    tensor_type = _encode_message(
        "tensor_type", elem_type=element_type, shape=_encode_message("shape", dim=dims)
    )
    return _encode_message(
        "value", name=name, type=_encode_message("type", tensor_type=tensor_type)
    )


def _encode_message(kind: str, **fields: int | str | bytes | list) -> bytes:
    """Encode a protobuf message. Fields are unsigned ints, strings, bytes (e.g. nested messages) or lists of these."""
    parts = []
    for name, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [
                    _encode_varint(_PROTO_FIELD_NUMBERS[kind][name] << 3),
                    _encode_varint(value),
                ]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(_PROTO_FIELD_NUMBERS[kind][name] << 3 | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
