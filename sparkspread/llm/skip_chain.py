"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens. Skip edges connect distant mentions of the same word and share one potential
table, so evidence at one mention propagates to the others. Label 0 means "no entity". Tokens that can only take this
label are pruned from the graph; splitting the chain there is exact and keeps the graph much smaller than the text.

A word's label could change at any of its skip edges, so the odds of disagreement are divided among those edges.
Evidence then propagates as strongly across thousands of mentions as across two.
"""

from dataclasses import dataclass

import numpy as np

from sparkspread.llm.learning import descend

# Placeholder feature with weights fixed at 0, used when a template does not apply to a token.
NO_FEATURE = 0

TRAINING_STEPS = 60
LEARNING_RATE = 0.7
L2_PENALTY = 0.01

# Prior penalty for assigning different labels to two mentions of the same word.
DISAGREEMENT_COST = 20.0

# Message passing stops once no log-belief changes by more than this. Cycles may prevent a few from converging.
TOLERANCE = 0.02
MAX_SWEEPS = 50
TRAINING_SWEEPS = 9


@dataclass(frozen=True)
class Graph:
    """Token features and the edges between tokens.

    `features` has shape (n_templates, n_tokens). `edges` holds the chain edges and then the skip edges, each as a
    row of earlier tokens and a row of later tokens. A token appears at most once per row, so the edges of each type
    form paths. A path's edges are stored contiguously, ordered from its first token to its last.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChainCrf:
    """Model parameters: per-label feature weights, and pairwise log-potentials for chain edges and skip edges."""

    weights: np.ndarray
    potentials: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _find_paths(graph: Graph) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each edge's path id and the scale factor for its disagreement odds, for both edge types."""
    chain_ids, skip_ids = (
        np.cumsum(src != np.roll(dst, 1)) for src, dst in graph.edges
    )
    return [
        (chain_ids, np.ones(len(chain_ids))),
        (skip_ids, 1 / np.bincount(skip_ids)[skip_ids]),
    ]


def _apply_transition(
    table: np.ndarray, scale: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Multiply `table` by each column of `probs`, scaling the off-diagonal entries by that column's `scale`."""
    return scale * (table @ probs) + (1 - scale) * table.diagonal()[:, None] * probs


def _prefix_scan(matrices: np.ndarray) -> np.ndarray:
    """Apply `matrices` in sequence to a vector of ones and return each intermediate vector, up to a scale factor.

    Adjacent matrices are multiplied pairwise and recursively, giving linear work and logarithmic depth.
    """
    states = np.ones((len(matrices) + 1, matrices.shape[1]))
    if len(matrices) > 1:
        products = matrices[1::2] @ matrices[:-1:2]
        products /= np.einsum("nij->n", products)[:, None, None]
        states[2::2] = _prefix_scan(products)
    states[1::2] = np.einsum("nij,nj->ni", matrices[::2], states[:-1:2])
    return states[1:] / states[1:, :1]


def _compute_path_messages(
    table: np.ndarray,
    scale: np.ndarray,
    evidence: np.ndarray,
    old_messages: np.ndarray,
    continues_path: np.ndarray,
) -> np.ndarray:
    """Compute the new log-messages along entire paths, whose edges are given in traversal order.

    `evidence` is each sender's belief excluding its receiver's message. Where `continues_path` is true, the previous
    edge's contribution to that belief, from `old_messages`, is replaced by its new message.
    """
    local_probs = _softmax(evidence - np.roll(old_messages, 1, axis=1) * continues_path)
    messages = _apply_transition(table, scale, local_probs)
    linked_edges = np.flatnonzero(continues_path | np.roll(continues_path, -1))
    transitions = table * local_probs.T[linked_edges, None, :]
    is_path_start = ~continues_path[linked_edges]
    transitions *= np.maximum(np.eye(len(table)), scale[linked_edges, None, None])
    # Identical columns reset the scan at the start of each path, making it independent of the previous path.
    transitions[is_path_start] = messages.T[linked_edges[is_path_start], :, None]
    messages[:, linked_edges] = _prefix_scan(transitions).T
    return np.log(messages / messages[0])


def _propagate_beliefs(
    model: SkipChainCrf, graph: Graph, max_sweeps: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run loopy belief propagation and return all beliefs and messages in log space.

    Each sweep makes a forward and a backward pass over the full length of every chain path, then every skip path.
    After the first sweep, messages are recomputed only for paths on which a belief changed.
    """
    beliefs = sum(model.weights.take(template, axis=1) for template in graph.features)
    messages = [np.zeros((2, len(beliefs), edges.shape[1])) for edges in graph.edges]
    edge_types = list(
        zip(graph.edges, _find_paths(graph), np.exp(model.potentials), messages)
    )
    active_tokens = np.ones(beliefs.shape[1], bool)
    for _ in range(max_sweeps):
        changed = np.zeros_like(active_tokens)
        for edges, (path_ids, scale), potential, edge_messages in edge_types:
            active_paths = np.zeros(len(path_ids) + 1, bool)
            active_paths[path_ids[(active_tokens | changed)[edges].any(axis=0)]] = True
            active_edges = np.flatnonzero(active_paths[path_ids])
            for direction, (table, edge_idx) in enumerate(
                ((potential.T, active_edges), (potential, active_edges[::-1]))
            ):
                senders = edges[direction, edge_idx]
                receivers = edges[1 - direction, edge_idx]
                old_messages = edge_messages[direction].take(edge_idx, axis=1)
                evidence = beliefs.take(senders, axis=1) - edge_messages[
                    1 - direction
                ].take(edge_idx, axis=1)
                new_messages = _compute_path_messages(
                    table,
                    scale[edge_idx],
                    evidence,
                    old_messages,
                    np.diff(path_ids[edge_idx], prepend=-1) == 0,
                )
                delta = new_messages - old_messages
                for label in range(1, len(beliefs)):
                    edge_messages[direction, label][edge_idx] = new_messages[label]
                    beliefs[label][receivers] += delta[label]
                changed[receivers[np.abs(delta).max(axis=0) > TOLERANCE]] = True
        if not changed.any():
            break
        active_tokens = changed
    return beliefs, messages


def marginals(model: SkipChainCrf, graph: Graph) -> np.ndarray:
    """Return the marginal probability of each label (rows) for each token (columns)."""
    return _softmax(_propagate_beliefs(model, graph, MAX_SWEEPS)[0])


def fit_skip_chain(
    graph: Graph, labels: np.ndarray, n_labels: int, n_features: int
) -> SkipChainCrf:
    """Maximise the L2-regularised likelihood of `labels`, approximating the marginals by belief propagation."""
    one_hot = np.eye(n_labels)[:, labels]
    off_diagonal = 1 - np.eye(n_labels).ravel()
    prior = np.append(
        np.zeros(n_labels * (n_features + n_labels)), -DISAGREEMENT_COST * off_diagonal
    )

    def unpack(parameters: np.ndarray) -> SkipChainCrf:
        weights, potentials = np.split(parameters, [n_labels * n_features])
        # Edges may only penalise disagreement. A positive score would accumulate over many repeats of a word or line.
        clipped_potentials = np.minimum(potentials, 0).reshape(-1, n_labels, n_labels)
        return SkipChainCrf(weights.reshape(n_labels, n_features), clipped_potentials)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        model = unpack(parameters)
        beliefs, messages = _propagate_beliefs(model, graph, TRAINING_SWEEPS)
        residuals = np.tile(_softmax(beliefs) - one_hot, len(graph.features)) * (
            graph.features.ravel() != NO_FEATURE
        )
        gradients = [
            np.bincount(graph.features.ravel(), label_residuals, n_features)
            for label_residuals in residuals
        ]
        edge_types = zip(
            graph.edges, _find_paths(graph), np.exp(model.potentials), messages
        )
        for (src, dst), (_, scale), potential, (forward, backward) in edge_types:
            left = _softmax(beliefs[:, src] - backward)
            right = _softmax(beliefs[:, dst] - forward)
            expected = potential * (
                (
                    scale
                    * left
                    / (left * _apply_transition(potential, scale, right)).sum(axis=0)
                )
                @ right.T
            )
            gradients.append(
                (expected - one_hot[:, src] @ one_hot[:, dst].T).ravel() * off_diagonal
            )
        return np.concatenate(gradients) + L2_PENALTY * (parameters - prior)

    return unpack(descend(compute_gradient, prior, TRAINING_STEPS, LEARNING_RATE))
