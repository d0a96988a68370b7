import numpy as np
import pytest

from balcao.llm.attention import Adam, Network, NetworkShape, iter_window_batches

MODEL_SHAPE = NetworkShape(inputs=5, classes=5, width=8, window=6)


@pytest.fixture
def network():
    return Network(MODEL_SHAPE, 5 * MODEL_SHAPE.random_weights(0).astype(np.float64))


@pytest.mark.parametrize(("window", "stride"), [(6, 6), (6, 4), (6, 1)])
def test_windows_score_each_position_once_with_overlap_as_context(window, stride):
    lengths = np.array([1, 5, 6, 7, 2, 23])
    batches = list(iter_window_batches(lengths, window, stride, batch=4))
    positions, loss_mask = (np.concatenate(arrays) for arrays in zip(*batches))
    assert positions[loss_mask].tolist() == list(range(lengths.sum()))
    sequence_positions = np.concatenate([np.arange(length) for length in lengths])
    context_lengths = loss_mask.nonzero()[1]
    assert (np.minimum(sequence_positions, window - stride) <= context_lengths).all()
    assert (context_lengths <= sequence_positions).all()


def test_batched_attention_matches_per_token_reference(network):
    inputs, targets = np.random.default_rng(1).integers(5, size=(2, 3, 6))
    weights = MODEL_SHAPE.views(network.weights)
    expected = []
    for row, pos in np.ndindex(inputs.shape):
        context = (
            weights["embedding"][inputs[row, : pos + 1]]
            + weights["position"][: pos + 1]
        )
        attention = np.exp(context @ (context[-1] @ weights["query_key"]))
        hidden = np.tanh(
            context[-1] + attention / attention.sum() @ context @ weights["value"]
        )
        exp_logits = np.exp(weights["output"] @ hidden + weights["bias"][:, 0])
        expected.append(np.log(exp_logits[targets[row, pos]] / exp_logits.sum()))
    assert network.log_probabilities(inputs, targets, inputs >= 0) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(network):
    inputs, targets = np.random.default_rng(2).integers(5, size=(2, 3, 6))
    batch = inputs, targets, inputs != 0

    def loss(delta):
        return (
            -Network(MODEL_SHAPE, network.weights + delta)
            .log_probabilities(*batch)
            .mean()
        )

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(*batch) == pytest.approx(numerical_grad, abs=1e-6)


def test_gradient_matches_finite_differences_for_odd_width():
    shape = NetworkShape(inputs=5, classes=5, width=3, window=6)
    weights = 5 * shape.random_weights(0).astype(np.float64)
    inputs, targets = np.random.default_rng(2).integers(5, size=(2, 3, 6))
    batch = inputs, targets, inputs != 0

    def loss(delta):
        return -Network(shape, weights + delta).log_probabilities(*batch).mean()

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert Network(shape, weights).gradient(*batch) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_network_learns_to_attend_to_first_token():
    network = Network(MODEL_SHAPE, MODEL_SHAPE.random_weights(0))
    rng = np.random.default_rng(3)
    optimiser = Adam(network.weights, 0.02)
    for _ in range(300):
        inputs = rng.integers(5, size=(32, 6))
        batch = inputs, inputs[:, [0] * 6], inputs >= 0
        pre_update_log_prob = network.log_probabilities(*batch).mean()
        optimiser.step(network.gradient(*batch))
    assert np.exp(pre_update_log_prob) > 0.9
