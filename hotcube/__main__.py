"""``python -m hotcube sparse|dense|spatial-join INPUT [OUTPUT] [--on-error drop]``."""

from hotcube.plans.programs import main

main()
