"""Broadcast this package's code once to reduce serialization overhead across many short jobs.

The package is pickled by value with each task, and a pickled class includes all its methods and their helpers.
Serializing and deserializing them can take as long as a short job itself. Workers cache broadcasts across tasks.
"""

import io
import pickle
from collections.abc import Callable, Sequence
from functools import partial

from pyspark import Broadcast, SparkContext, cloudpickle


def broadcast_with_code(sc: SparkContext, value: object) -> Broadcast:
    """Broadcast ``value`` with cloudpickle so executors can deserialize it without the package installed."""
    return sc.broadcast(_CloudpickleWrapper(value))


class SharedCode:
    """Functions and classes shared with executors through a broadcast variable."""

    def __init__(self, sc: SparkContext, *code: Callable):
        self._code = code
        self._shared = broadcast_with_code(sc, code)

    def lightened(self, function: Callable) -> Callable:
        """Wrap ``function`` for use in tasks so that its pickle references the broadcast code without embedding it."""
        _SharedCodePickler(buffer := io.BytesIO(), self._code).dump(function)
        return partial(_call_with_shared_code, self._shared, buffer.getvalue())


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class _SharedCodePickler(pickle.Pickler):
    def __init__(self, file: io.BytesIO, code: Sequence[Callable]):
        super().__init__(file, pickle.HIGHEST_PROTOCOL)
        self.places = {id(obj): index for index, obj in enumerate(code)}

    def persistent_id(self, obj: object) -> int | None:
        return self.places.get(id(obj))


class _Reader(pickle.Unpickler):
    code: Sequence[Callable]

    def persistent_load(self, index: int) -> Callable:
        return self.code[index]


def _call_with_shared_code(
    shared: Broadcast, function: bytes, *arguments: object
) -> object:
    unpickler = _Reader(io.BytesIO(function))
    unpickler.code = shared.value
    return unpickler.load()(*arguments)
