"""Test the per-worker model cache that persists across tasks."""

import weakref

from martspark.llm import tasks


class Model:
    """Stub model with a reference cycle, like the one between an encoder and its cache."""

    def __init__(self, path):
        self.path, self.own = path, self


def test_worker_caches_only_most_recently_used_model():
    first_model_ref = weakref.ref(tasks.load_cached_model(Model, "one"))
    assert tasks.load_cached_model(Model, "one") is first_model_ref()
    assert tasks.load_cached_model(Model, "other").path == "other"
    assert first_model_ref() is None
