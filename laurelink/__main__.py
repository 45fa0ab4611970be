import sys

from laurelink.cli import main

if __name__ == "__main__":
    sys.exit(main())
