"""See the package docstring of tonemeter."""
