"""The package as a whole."""

import importlib
import pkgutil

import salesmart


def test_every_module_imports_without_a_session():
    for module in pkgutil.walk_packages(salesmart.__path__, "salesmart."):
        importlib.import_module(module.name)
