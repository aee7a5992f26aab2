"""NumPy implementation of the win-probability network for one batch of drafts.

A draft's ten slots are initialized with hero embeddings and passed through graph blocks, where each slot aggregates
messages from itself, its teammates and its opponents. A dense head maps the difference between the two sum-pooled
team vectors to log-odds. Spark tasks run this code on their own partitions for both inference and training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pickwise.game import DRAFT_SIZE, NUM_HEROES, PADDING_ID, TEAM_SIZE
from pickwise.model.arrays import retain_freed_memory

_NEIGHBOR_COUNTS = {"self": 1, "teammate": TEAM_SIZE - 1, "opponent": TEAM_SIZE}


def neighbor_weights(link: str) -> np.ndarray:
    """Return the row-normalized slot adjacency matrix for the edge type ``link``."""
    side = np.arange(DRAFT_SIZE) // TEAM_SIZE
    same_slot = np.eye(DRAFT_SIZE, dtype=bool)
    same_side = side[:, None] == side
    adjacency = {
        "self": same_slot,
        "teammate": same_side & ~same_slot,
        "opponent": ~same_side,
    }[link]
    return adjacency / adjacency.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def summed_cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, logits * (1 - 2 * labels)).sum(dtype=np.float64))


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters that determine a network's tensors and their shapes."""

    embedding_size: int = 64
    graph_layers: tuple[int, ...] = (64, 64, 64)
    dense_layers: tuple[int, ...] = (64, 32, 32)
    is_symmetric: bool = True
    teammate_connections: bool = True
    opponent_connections: bool = True
    num_heroes: int = NUM_HEROES

    def __post_init__(self) -> None:
        for name in ("graph_layers", "dense_layers"):
            if not getattr(self, name):
                raise ValueError(f"{name} needs at least one layer")
            # Widths loaded from JSON or tables are lists; convert to tuples so identical architectures compare equal.
            object.__setattr__(self, name, tuple(getattr(self, name)))

    @property
    def links(self) -> list[str]:
        return (
            ["self"]
            + ["teammate"] * self.teammate_connections
            + ["opponent"] * self.opponent_connections
        )

    @cached_property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name, ordered as in the flat parameter vector."""
        shapes = {"embedding": (self.num_heroes, self.embedding_size)}
        in_dim = self.embedding_size
        for block, width in enumerate(self.graph_layers):
            for link in self.links:
                shapes |= {
                    f"graph.{block}.{link}.weight": (width, in_dim),
                    f"graph.{block}.{link}.bias": (width,),
                }
            shapes |= {
                f"graph.{block}.mix.weight": (len(self.links),),
                f"graph.{block}.mix.bias": (1,),
            }
            in_dim = width
        for layer, width in enumerate(self.dense_layers):
            shapes |= {
                f"dense.{layer}.weight": (width, in_dim),
                f"dense.{layer}.bias": (width,),
            }
            in_dim = width
        return shapes | {"output.weight": (1, in_dim), "output.bias": (1,)}

    @property
    def size(self) -> int:
        return sum(math.prod(shape) for shape in self.shapes.values())

    def tensors(self, parameters: np.ndarray) -> dict[str, np.ndarray]:
        """Return named tensor views into a flat parameter vector."""
        views, offset = {}, 0
        for name, shape in self.shapes.items():
            views[name] = parameters[
                offset : (offset := offset + math.prod(shape))
            ].reshape(shape)
        return views


class Network:
    """An architecture and its parameters. Computation uses the parameters' dtype.

    Drafts are arrays of shape (drafts, 10). A ``trace`` dict caches the intermediate values that ``gradient`` needs.
    """

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        retain_freed_memory()
        self.architecture = architecture
        self.parameters = parameters
        self.tensors = architecture.tensors(parameters)

    def slot_vectors(
        self,
        drafts: np.ndarray,
        num_blocks: int | None = None,
        trace: dict | None = None,
    ) -> np.ndarray:
        """Return the pre-ReLU slot vectors after the first ``num_blocks`` graph blocks, shaped (10, drafts, width)."""
        # Before the first aggregation a slot depends only on its hero, so block 0 runs once per hero, not per pick.
        hidden = self.tensors["embedding"]
        for block in range(len(self.architecture.graph_layers[:num_blocks])):
            activations = _relu_inplace(self._linked(block, hidden))
            if trace is not None:
                trace[f"graph.{block}"] = hidden, activations
            hidden = self._mixed(
                block, activations if block else activations.take(drafts.T, axis=1)
            )
        return hidden

    def team_vectors(self, drafts: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Return the sum-pooled radiant and dire vectors after all graph blocks, shaped (2, drafts, width)."""
        slots = _relu_inplace(self.slot_vectors(drafts, trace=trace))
        if trace is not None:
            trace["slots"] = slots
        return _sum_by_team(slots)

    def trial_logits(
        self, drafts: np.ndarray, slot: int, heroes: np.ndarray
    ) -> np.ndarray:
        """Return the logits for each candidate in ``heroes`` placed in ``slot`` of each draft, shaped (drafts, heroes).

        Up to the ReLU in block 1, a hero's contribution is independent of the rest of the draft. That part is computed
        once per hero and once per draft, then summed for each pair.
        """
        slot_mask = np.arange(DRAFT_SIZE) == slot
        num_blocks = len(self.architecture.graph_layers)

        def compute_additive_part(batch: np.ndarray) -> np.ndarray:
            slots = self.slot_vectors(batch, 1)
            return self._linked(1, slots) if num_blocks > 1 else slots

        hero_only = compute_additive_part(
            np.where(slot_mask, np.append(PADDING_ID, heroes)[:, None], PADDING_ID)
        )
        deltas = hero_only[..., 1:, :] - hero_only[..., :1, :]
        baselines = compute_additive_part(np.where(slot_mask, PADDING_ID, drafts))
        logits = np.empty((len(drafts), len(heroes)), deltas.dtype)
        for row in range(len(drafts)):
            hidden = deltas + baselines[..., row, None, :]
            for block in range(1, num_blocks):
                hidden = self._mixed(
                    block,
                    _relu_inplace(self._linked(block, hidden) if block > 1 else hidden),
                )
            radiant, dire = _sum_by_team(_relu_inplace(hidden))
            logits[row] = self.head(radiant - dire)
        return logits

    def head(self, team_diff: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Compute radiant win logits from the difference between the team vectors (radiant minus dire)."""
        symmetric = self.architecture.is_symmetric
        hidden = [np.concatenate([team_diff, -team_diff]) if symmetric else team_diff]
        for layer in range(len(self.architecture.dense_layers)):
            hidden.append(_relu_inplace(self._layer(f"dense.{layer}", hidden[-1])))
        if trace is not None:
            trace["head"] = hidden
        scores = (hidden[-1] * self.tensors["output.weight"]).sum(
            axis=1
        ) + self.tensors["output.bias"]
        return (
            scores[: len(team_diff)] - scores[len(team_diff) :] if symmetric else scores
        )

    def logits(self, drafts: np.ndarray, trace: dict | None = None) -> np.ndarray:
        radiant, dire = self.team_vectors(drafts, trace)
        return self.head(radiant - dire, trace)

    def gradient(
        self, drafts: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the batch's summed cross-entropy loss and its gradient as a flat vector."""
        trace: dict = {}
        logits = self.logits(drafts, trace)
        flat_grad = np.zeros_like(self.parameters)
        param_grads = self.architecture.tensors(flat_grad)
        logit_grad = (sigmoid(logits) - labels).astype(flat_grad.dtype)
        self._graph_backward(
            drafts,
            self._head_backward(logit_grad, trace, param_grads),
            trace,
            param_grads,
        )
        return summed_cross_entropy(logits, labels), flat_grad

    def _layer(
        self, layer: str, inputs: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        out = np.matmul(
            inputs, np.ascontiguousarray(self.tensors[f"{layer}.weight"].T), out=out
        )
        out += np.full(out.shape[-2:], self.tensors[f"{layer}.bias"])
        return out

    def _linked(self, block: int, inputs: np.ndarray) -> np.ndarray:
        """Apply each link's linear layer to ``inputs`` and return the stacked pre-ReLU outputs."""
        links = self.architecture.links
        width = self.architecture.graph_layers[block]
        outputs = np.empty((len(links), *inputs.shape[:-1], width), inputs.dtype)
        for link, out in zip(links, outputs):
            self._layer(f"graph.{block}.{link}", inputs, out)
        return outputs

    def _shares(self, block: int) -> dict[str, np.floating]:
        """Return each link's per-message weight: its mixing weight divided by its neighbor count."""
        weights = zip(
            self.architecture.links, self.tensors[f"graph.{block}.mix.weight"]
        )
        return {link: weight / _NEIGHBOR_COUNTS[link] for link, weight in weights}

    def _mixed(self, block: int, messages: np.ndarray) -> np.ndarray:
        """Average each link's messages, shaped (10, drafts, width), over neighbors and take the links' weighted sum.

        All slots in a team reuse the same two team sums; each slot's own message is subtracted from the teammate sum.
        """
        by_team = messages.reshape(len(messages), 2, TEAM_SIZE, *messages.shape[2:])
        scales = self._shares(block)
        by_link = dict(zip(self.architecture.links, by_team))
        slots = scales["self"] * by_link["self"]
        teams = self.tensors[f"graph.{block}.mix.bias"]
        if "teammate" in by_link:
            slots -= scales["teammate"] * by_link["teammate"]
            teams = teams + scales["teammate"] * by_link["teammate"].sum(
                axis=1, keepdims=True
            )
        if "opponent" in by_link:
            teams = (
                teams
                + scales["opponent"]
                * by_link["opponent"].sum(axis=1, keepdims=True)[::-1]
            )
        slots += teams
        return slots.reshape(messages.shape[1:])

    def _layer_backward(
        self, layer: str, inputs: np.ndarray, grad: np.ndarray, param_grads: dict
    ) -> np.ndarray:
        param_grads[f"{layer}.weight"][:] = grad.T @ inputs
        param_grads[f"{layer}.bias"][:] = np.ones(len(grad), grad.dtype) @ grad
        return grad @ self.tensors[f"{layer}.weight"]

    def _head_backward(
        self, grad: np.ndarray, trace: dict, param_grads: dict
    ) -> np.ndarray:
        symmetric = self.architecture.is_symmetric
        hidden = trace["head"]
        batch_size = len(grad)
        grad = (np.concatenate([grad, -grad]) if symmetric else grad)[:, None]
        grad = self._layer_backward("output", hidden[-1], grad, param_grads)
        for layer in reversed(range(len(self.architecture.dense_layers))):
            grad = self._layer_backward(
                f"dense.{layer}",
                hidden[layer],
                grad * (hidden[layer + 1] > 0),
                param_grads,
            )
        return grad[:batch_size] - grad[batch_size:] if symmetric else grad

    def _graph_backward(
        self, drafts: np.ndarray, grad: np.ndarray, trace: dict, param_grads: dict
    ) -> None:
        grad = np.stack([grad, -grad])[:, None] * (trace["slots"] > 0).reshape(
            2, TEAM_SIZE, *grad.shape
        )
        for block in reversed(range(len(self.architecture.graph_layers))):
            inputs, activations = trace[f"graph.{block}"]
            team_sums = grad.sum(axis=1, keepdims=True)
            param_grads[f"graph.{block}.mix.bias"][:] = team_sums.sum()
            self_grad, team_grad, opponent_grad = (
                (grad, team_sums, team_sums[::-1])
                if block
                else _sum_by_hero(grad, team_sums, drafts, len(inputs))
            )
            message_grads = {
                "self": self_grad,
                "teammate": team_grad - self_grad,
                "opponent": opponent_grad,
            }
            grad = None
            for link_idx, ((link, scale), activation) in enumerate(
                zip(self._shares(block).items(), activations)
            ):
                link_grad = (
                    message_grads[link] * (activation > 0).reshape(self_grad.shape)
                ).reshape(activation.shape)
                weight_key, bias_key = (
                    f"graph.{block}.{link}.{name}" for name in ("weight", "bias")
                )
                weight_grad = (
                    (link_grad.mT @ inputs)
                    .reshape(-1, *param_grads[weight_key].shape)
                    .sum(axis=0)
                )
                bias_grad = np.ones(
                    link_grad.size // link_grad.shape[-1], link_grad.dtype
                ) @ link_grad.reshape(-1, link_grad.shape[-1])
                param_grads[weight_key][:], param_grads[bias_key][:] = (
                    scale * weight_grad,
                    scale * bias_grad,
                )
                # Scaling a ReLU layer's output is equivalent to scaling its weights and bias.
                scale_grad = np.vdot(weight_grad, self.tensors[weight_key]) + np.vdot(
                    bias_grad, self.tensors[bias_key]
                )
                param_grads[f"graph.{block}.mix.weight"][link_idx] = (
                    scale_grad / _NEIGHBOR_COUNTS[link]
                )
                input_grad = link_grad @ (scale * self.tensors[weight_key])
                grad = (
                    input_grad if grad is None else np.add(grad, input_grad, out=grad)
                )
            grad = grad.reshape(2, TEAM_SIZE, *inputs.shape[1:]) if block else grad
        param_grads["embedding"][:] = grad
        param_grads["embedding"][PADDING_ID] = 0


def _relu_inplace(values: np.ndarray) -> np.ndarray:
    """Apply ReLU in place. NumPy is three times as fast comparing against a zero matrix as against a scalar zero."""
    return np.maximum(values, np.zeros(values.shape[-2:], values.dtype), out=values)


def _sum_by_team(slots: np.ndarray) -> np.ndarray:
    return slots.reshape(2, TEAM_SIZE, *slots.shape[1:]).sum(axis=1)


def _sum_by_hero(
    slots: np.ndarray, teams: np.ndarray, drafts: np.ndarray, num_heroes: int
) -> list[np.ndarray]:
    """Return the slot, own-team and opposing-team vectors, each summed per hero over that hero's picks."""
    one_hot = np.zeros((drafts.size, num_heroes), slots.dtype)
    one_hot[np.arange(drafts.size), drafts.T.ravel()] = 1
    team_counts = one_hot.reshape(2, TEAM_SIZE, -1).sum(axis=1).reshape(-1, num_heroes)
    pairs = [(one_hot, slots), (team_counts, teams), (team_counts, teams[::-1])]
    return [counts.T @ vectors.reshape(len(counts), -1) for counts, vectors in pairs]
