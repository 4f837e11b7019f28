"""A GRU language model (Cho et al., 2014) over small integer token ids ("units"), with a class-factored softmax.

A class is a contiguous range of units and a group is a contiguous range of classes, so
``P(unit) = P(group) * P(class | group) * P(unit | class)`` needs three small softmaxes instead of one over the whole
vocabulary (Goodman, 2001). Frequent units go in small classes, which further reduces the average cost per token
(Mikolov et al., 2011). Text is batched into parallel streams ("lanes") and processed one window at a time. The hidden
state carries over between windows and is reset only at document boundaries.
"""

import numpy as np

END_TOKEN = 0
LANES = 256
MIN_UPDATES = 200
# A lane's initial state is estimated from this many preceding units, and accepted if it is within the tolerance of the
# previous lane's final state.
WARMUP_STEPS = 256
STATE_TOLERANCE = 1e-5
MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.99, 1e-5
# Softmax levels, bottom up. Each has one weight table per output of the level above, named ``<level>_<number>``.
SOFTMAX_LEVELS = ("member", "class", "group")

Weights = dict[str, np.ndarray]


def init_weights(unit_counts: np.ndarray, hidden_size: int, seed: int) -> Weights:
    """Return initial weights that predict the unigram distribution. A softmax table's last column holds its biases."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.1, (len(unit_counts), hidden_size)),
        "input": rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)
        ),
        # Spread update gate biases from fast to slow decay, so that some cells retain state far beyond one window.
        "gate_bias": np.concatenate(
            [np.linspace(-1, 3, hidden_size), np.zeros(2 * hidden_size)]
        )[:, None],
    }
    # Giving each class an equal sum of square-root counts minimizes the expected class size per token.
    num_classes = np.sqrt(unit_counts / unit_counts.sum()).sum()
    counts = unit_counts
    for level, num_tables in zip(SOFTMAX_LEVELS, (num_classes, num_classes**0.5, 1)):
        sqrt_counts = np.sqrt(counts)
        table_ids = np.floor(
            (sqrt_counts.cumsum() - sqrt_counts)
            / sqrt_counts.sum()
            * np.ceil(num_tables)
        )
        buckets = np.split(counts, 1 + np.flatnonzero(np.diff(table_ids)))
        for number, bucket in enumerate(buckets):
            weights[f"{level}_{number:04}"] = np.column_stack(
                [np.zeros((len(bucket), hidden_size)), np.log(bucket / bucket.sum())]
            )
        counts = np.array([bucket.sum() for bucket in buckets])
    return {name: values.astype(np.float32) for name, values in weights.items()}


def unit_dtype(units: int) -> np.dtype:
    """Return the smallest dtype that can index a vocabulary of size ``units``."""
    return np.min_scalar_type(units - 1).newbyteorder("<")


def train(weights: Weights, units: np.ndarray, window: int, rate: float) -> Weights:
    """Run one epoch of Adam over concatenated documents, truncating backpropagation at the start of each window.

    Embedding updates are sparse: only the rows that a window looks up are updated.
    """
    num_lanes = int(np.clip(len(units) // (window * MIN_UPDATES), 1, LANES))
    inputs, targets = _split_into_lanes(units, num_lanes)
    dense = {name: values for name, values in weights.items() if name != "embedding"}
    embedding = _with_adam_moments(weights["embedding"])
    flat = _with_adam_moments(flatten(dense))
    dense = unflatten(flat[0], dense)
    state = _zero_state(weights, num_lanes)
    num_updates = -(-len(targets) // window)
    # Lower the learning rate when there is too little text to average out gradient noise.
    rate *= min(num_updates / MIN_UPDATES, 1) * (num_lanes / LANES) ** 0.25
    for update in range(num_updates):
        steps = slice(update * window, (update + 1) * window)
        unique_units, local_ids = _reindex_units(inputs[steps])
        rows = embedding.take(unique_units, axis=1)
        forward = ForwardPass(
            dense | {"embedding": rows[0]}, local_ids, targets[steps], state
        )
        gradients = forward.gradients()
        state = forward.last_state
        step_size = (
            rate
            * (1 - update / num_updates)
            * _decay_weight_sum(SMOOTHING, update) ** 0.5
            / _decay_weight_sum(MOMENTUM, update)
        )
        _adam_step(*rows, gradients.pop("embedding"), step_size)
        _adam_step(*flat, flatten(gradients), step_size)
        embedding[:, unique_units] = rows
    return dense | {"embedding": embedding[0]}


def log_likelihoods(
    weights: Weights, units: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the natural log-likelihood of each document. Every document must end with ``END_TOKEN``.

    Documents are concatenated and split into equal-length lanes, so one long text costs no more than many short ones.
    A lane that starts mid-document needs the previous lane's final state, so it starts from a warm-up estimate. If the
    estimate is outside the tolerance, the lane is recomputed until its states converge to those of its previous run.
    """
    num_lanes = int(np.clip(len(units) // (4 * WARMUP_STEPS), 1, LANES))
    inputs, targets = _split_into_lanes(units, num_lanes)
    init_states = _zero_state(weights, num_lanes)
    if num_lanes > 1:
        init_states[:, 1:] = _forward_windows(
            weights,
            inputs[-WARMUP_STEPS:, :-1],
            targets[-WARMUP_STEPS:, :-1],
            init_states[:, 1:],
            window,
        )[1][-1]
    (log_probs, states), starts_mid_doc = (
        _forward_windows(weights, inputs, targets, init_states, window),
        inputs[0, 1:] != END_TOKEN,
    )
    while len(
        stale_lanes := 1
        + np.flatnonzero(
            starts_mid_doc & _states_differ(states[-1][:, :-1], init_states[:, 1:])
        )
    ):
        init_states[:, stale_lanes] = state = states[-1][:, stale_lanes - 1]
        for i, saved_state in enumerate(states):
            steps = slice(i * window, (i + 1) * window)
            log_probs[steps, stale_lanes], (state,) = _forward_windows(
                weights,
                inputs[steps, stale_lanes],
                targets[steps, stale_lanes],
                state,
                window,
            )
            still_stale, saved_state[:, stale_lanes] = (
                _states_differ(state, saved_state[:, stale_lanes]),
                state,
            )
            stale_lanes = stale_lanes[still_stale]
            state = state[:, still_stale]
            if not len(stale_lanes):
                break
    return np.add.reduceat(log_probs.T.ravel()[: len(units)], offsets[:-1], dtype=float)


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate(
        [weights[name].ravel() for name in sorted(weights)], dtype=np.float32
    )


def unflatten(flat: np.ndarray, template: Weights) -> Weights:
    """Return views of a flat array with the same names and shapes as ``template``."""
    names = sorted(template)
    parts = np.split(flat, np.cumsum([template[name].size for name in names])[:-1])
    return {
        name: part.reshape(template[name].shape) for name, part in zip(names, parts)
    }


def _zero_state(weights: Weights, num_lanes: int) -> np.ndarray:
    return np.zeros((weights["embedding"].shape[1], num_lanes), np.float32)


def _states_differ(states: np.ndarray, other_states: np.ndarray) -> np.ndarray:
    return (np.abs(states - other_states) > STATE_TOLERANCE).any(axis=0)


def _reindex_units(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct units and each unit's index among them. ``END_TOKEN`` is always included and keeps its id."""
    is_present = np.zeros(int(units.max()) + 1, bool)
    is_present[units] = is_present[END_TOKEN] = True
    return np.flatnonzero(is_present), is_present.cumsum().take(units) - 1


def _with_adam_moments(values: np.ndarray) -> np.ndarray:
    """Stack weights with their zero-initialized first and second Adam moments."""
    return np.stack(
        [values, np.zeros_like(values), np.zeros_like(values)], dtype=np.float32
    )


def _adam_step(
    values: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    grad: np.ndarray,
    size: float,
) -> None:
    """Apply an Adam update, with moments stored as unnormalized decayed sums. All arrays are large, so modify in place."""
    first_moment *= MOMENTUM
    first_moment += grad
    second_moment *= SMOOTHING
    second_moment += np.square(grad, out=grad)
    np.sqrt(second_moment, out=grad)
    grad += EPSILON / (1 - SMOOTHING) ** 0.5
    np.divide(first_moment, grad, out=grad)
    grad *= size
    values -= grad


def _decay_weight_sum(decay: float, update: int) -> float:
    """Return the total weight of all updates so far in an exponentially decayed sum, for bias correction."""
    return (1 - decay ** (update + 1)) / (1 - decay)


def _split_into_lanes(
    units: np.ndarray, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return inputs and targets with shape (step, lane). The last lane wraps around so that all have equal length."""
    targets = np.resize(units, (num_lanes, -(-len(units) // num_lanes)))
    return (
        np.insert(targets.ravel()[:-1], 0, END_TOKEN).reshape(num_lanes, -1).T,
        targets.T,
    )


def _forward_windows(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    window: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the log probability of each target, and the hidden states after each window."""
    log_probs = np.empty(targets.shape, np.float32)
    states = [state]
    for start in range(0, len(targets), window):
        steps = slice(start, start + window)
        forward = ForwardPass(weights, inputs[steps], targets[steps], states[-1])
        log_probs[steps] = forward.log_probabilities()
        states.append(forward.last_state.copy())
    return log_probs, states[1:]


class ForwardPass:
    """The forward pass over one window. Units have shape (step, lane) and activations have shape (step, cell, lane)."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self.weights = weights
        self.inputs = np.ascontiguousarray(inputs, np.intp)
        self._recur(state)
        self._predict(targets.ravel())

    def _recur(self, state: np.ndarray) -> None:
        weights, hidden_size = self.weights, len(state)
        self.embedded = weights["embedding"].take(self.inputs, axis=0)
        self.goes_on = (self.inputs != END_TOKEN).astype(state.dtype)
        # Each step overwrites its input projection with the update gate, the reset gate and the candidate state.
        self.gates = weights["input"] @ self.embedded.transpose(0, 2, 1)
        self.gates += weights["gate_bias"]
        self.recurred = np.empty_like(self.gates)
        self.previous, self.states = np.empty(
            (2, len(self.inputs), *state.shape), state.dtype
        )
        for step, (gates, hidden_proj, prev_state) in enumerate(
            zip(self.gates, self.recurred, self.previous)
        ):
            np.multiply(state, self.goes_on[step], out=prev_state)
            np.matmul(weights["recurrent"], prev_state, out=hidden_proj)
            update_reset = gates[: 2 * hidden_size]
            candidate = gates[2 * hidden_size :]
            update_reset += hidden_proj[: 2 * hidden_size]
            _sigmoid(update_reset)
            candidate += update_reset[hidden_size:] * hidden_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=self.states[step])
            state *= update_reset[:hidden_size]
            state += candidate
        self.last_state = state

    def _predict(self, targets: np.ndarray) -> None:
        """Compute all softmax levels, sorting tokens by target so that each table needs one matrix multiplication."""
        num_steps, hidden_size, num_lanes = self.states.shape
        self.order = np.argsort(targets, kind="stable")
        # Append a constant 1 so that the matrix multiplication also adds the biases.
        outputs = np.ones((num_steps, num_lanes, hidden_size + 1), self.gates.dtype)
        outputs[:, :, :hidden_size] = self.states.transpose(0, 2, 1)
        outputs = outputs.reshape(len(targets), -1).take(self.order, axis=0)
        level_targets = targets[self.order]
        self.levels = []
        for level in SOFTMAX_LEVELS:
            tables = {
                name: self.weights[name]
                for name in sorted(self.weights)
                if name.startswith(level)
            }
            self.levels.append(_SoftmaxLevel(tables, outputs, level_targets))
            level_targets = self.levels[-1].table_numbers

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.empty(self.inputs.size, self.gates.dtype)
        log_probs[self.order] = sum(level.log_probabilities() for level in self.levels)
        return log_probs.reshape(self.inputs.shape)

    def gradients(self) -> Weights:
        """Backpropagate the window's mean loss to its first step. This overwrites the pass's buffers, so call it last."""
        weights, (num_steps, hidden_size, num_lanes) = self.weights, self.states.shape
        grads, grad_output = {}, 0
        for table_grads, grad_rows in map(_SoftmaxLevel.gradients, self.levels):
            grads |= table_grads
            grad_output += grad_rows
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        grad_output = grad_output.take(inverse_order, axis=0).reshape(
            num_steps, num_lanes, -1
        )
        grad_input_proj, grad_hidden_proj = self._through_time(
            grad_output[:, :, :hidden_size]
        )
        grads["recurrent"] = (grad_hidden_proj @ self.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads["input"] = (grad_input_proj @ self.embedded).sum(axis=0)
        grads["gate_bias"] = grad_input_proj.sum(axis=0).sum(axis=1, keepdims=True)
        grad_embedded = (
            (weights["input"].T @ grad_input_proj)
            .transpose(1, 0, 2)
            .reshape(hidden_size, -1)
        )
        grad_columns = [
            np.bincount(self.inputs.ravel(), grad, len(weights["embedding"]))
            for grad in grad_embedded
        ]
        grads["embedding"] = np.stack(grad_columns, axis=1, dtype=grad_embedded.dtype)
        return grads

    def _through_time(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of each step's input and hidden state projections."""
        grad_input_proj = np.empty_like(self.gates)
        grad_hidden_proj = np.empty_like(self.gates)
        grad_state = np.zeros_like(self.last_state)
        gates_shape = (3, *self.last_state.shape)
        for step in reversed(range(len(grad_output))):
            update, reset, candidate = self.gates[step].reshape(gates_shape)
            grad_update, grad_reset, grad_candidate = grad_input_proj[step].reshape(
                gates_shape
            )
            grad_state += grad_output[step].T
            grad_tanh_out = grad_state * (1 - update)
            np.multiply(grad_tanh_out, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(grad_tanh_out, self.states[step] - candidate, out=grad_update)
            gated_grad = grad_candidate * reset
            np.multiply(
                gated_grad * (1 - reset),
                self.recurred[step].reshape(gates_shape)[2],
                out=grad_reset,
            )
            np.concatenate(
                [grad_update, grad_reset, gated_grad], out=grad_hidden_proj[step]
            )
            grad_state -= grad_tanh_out
            grad_state += self.weights["recurrent"].T @ grad_hidden_proj[step]
            grad_state *= self.goes_on[step]
        return grad_input_proj, grad_hidden_proj


class _SoftmaxLevel:
    """One level of the factored softmax. ``choices`` are target indices across all its tables; ``rows`` are sorted by them."""

    def __init__(self, tables: Weights, rows: np.ndarray, choices: np.ndarray):
        self.tables, self.rows = tables, rows
        table_sizes = np.fromiter(map(len, tables.values()), np.intp)
        ends = np.searchsorted(choices, table_sizes.cumsum())
        self.table_numbers = np.arange(len(tables)).repeat(np.diff(ends, prepend=0))
        # Each row has one logit per output of its table, and all are stored in one flat array.
        row_ends = table_sizes.take(self.table_numbers).cumsum()
        self.hits = row_ends + choices - table_sizes.cumsum().take(self.table_numbers)
        self.odds = np.empty(row_ends[-1], rows.dtype)
        self.totals = np.empty(len(rows), rows.dtype)
        self.parts, offset = [], 0
        for (name, table), start, end in zip(
            tables.items(), [0, *ends.tolist()], ends.tolist()
        ):
            if start < end:
                scores = self.odds[
                    offset : offset + (end - start) * len(table)
                ].reshape(end - start, -1)
                self.parts.append(
                    (name, slice(start, end), rows[start:end].dot(table.T, scores))
                )
                offset += scores.size
        # States are in [-1, 1] and the biases are log probabilities, so there is no need to subtract the max logit.
        np.exp(self.odds, out=self.odds)
        ones = np.ones(table_sizes.max(), rows.dtype)
        for _, row_slice, scores in self.parts:
            scores.dot(ones[: scores.shape[1]], self.totals[row_slice])

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.odds.take(self.hits) / self.totals)

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean loss for the tables and the rows. Overwrites ``odds`` with the errors."""
        # Scale the rows instead of the errors, since the rows have fewer columns.
        self.odds[self.hits] -= self.totals
        scales = (
            (1 / (len(self.rows) * self.totals))
            .repeat(self.rows.shape[1])
            .reshape(self.rows.shape)
        )
        scaled_rows = self.rows * scales
        grad_rows = np.empty_like(self.rows)
        grads = {}
        for name, row_slice, errors in self.parts:
            grads[name] = errors.T.dot(scaled_rows[row_slice])
            errors.dot(self.tables[name], grad_rows[row_slice])
        grad_rows *= scales
        return (
            grads
            | {
                name: np.zeros_like(table)
                for name, table in self.tables.items()
                if name not in grads
            },
            grad_rows,
        )


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
