from lotstar.cli import main

main()
