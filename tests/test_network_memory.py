import tracemalloc

import numpy as np

from sunledger.models.kernels import gru


def test_gradient_peak_memory_is_bounded_per_hidden_unit_and_time_step():
    rng = np.random.default_rng(1)
    num_days = 200
    num_steps = 96
    encoded = gru.encode(
        rng.random((num_days, 7 * num_steps)),
        rng.random((num_days, num_steps)),
        rng.random((num_days, num_steps)),
    )
    targets = rng.random((num_days, num_steps))
    tracemalloc.start()
    try:
        gru.loss_and_gradient(gru.initial_weights(1), encoded, targets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6.5 * gru.HIDDEN_SIZE * targets.nbytes
