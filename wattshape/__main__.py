from wattshape.cli import main

main()
